"""Near-duplicate detection using SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints within Hamming distance d share at least 8 - d of their 8 bytes. The index has a
posting list of fingerprints for each (position, byte). Pairs that co-occur in at least 8 - d lists
become candidates, and their Hamming distance is then verified. There are no false negatives.

A single global index would have only 2,048 posting lists, so Spark first partitions fingerprints
into cells using a few byte positions as blocking keys. The keys are chosen so that every matching
pair shares a cell, and each cell indexes the remaining positions.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from carefold.llm.batches import TokenizedTexts, slice_batches, expand_ranges
from carefold.llm.expressions import doc_id, document_key, deduplicate_documents
from carefold.llm.linking import (
    join_cells,
    find_tile_starts,
    union_components,
    assign_component_leaders,
)
from carefold.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_ROWS = 1024

_POSITIONS = 8


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, the bigint `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance `max_distance`. ASCII letters are lowercased, and each fingerprint bit
    is a majority vote over all shingles in the text, with ties set to 0. A text shorter than
    `shingle_words` is a single shingle. Null and empty texts have fingerprint 0 and are clustered
    normally. Duplicate rows share a cluster. Rows with null ids are clustered too, but a non-null
    id always takes precedence as `component_id`. Other columns are ignored, and empty input returns
    an empty result.
    """
    clustered_df = _assign_simhash_groups(docs, shingle_words, max_distance, block_rows)
    return clustered_df.selectExpr(
        "doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, with all input columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then
    arbitrarily among rows with the same id and text.
    """
    join_keys = ["ordinal", "digest"]
    leader_keys = (
        _assign_simhash_groups(docs, shingle_words, max_distance, BLOCK_ROWS)
        .filter("ordinal = leader.ordinal AND digest = leader.digest")
        .select(*join_keys)
        .distinct()
    )
    keyed_docs = docs.select(struct("*").alias("document"), *document_key())
    return (
        deduplicate_documents(keyed_docs)
        .join(leader_keys, join_keys, "left_semi")
        .select("document.*")
    )


def find_similar_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    n_blocking_bytes: int,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of similar fingerprints.

    Two distinct `node` values are similar if they are within Hamming distance `max_distance`.
    `n_blocking_bytes` (1 to 3) and `block_rows` only affect how the work is partitioned.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            "The distance must be from 0 to 7 bits, or no byte need be shared."
        )
    cell_exprs = ", ".join(
        map(
            _cell, _blocking_byte_positions(_POSITIONS - max_distance, n_blocking_bytes)
        )
    )
    cell_members = nodes.selectExpr(
        "node", f"explode(array({cell_exprs})) AS cell", "false AS visitor"
    )
    find_edges = partial(_find_edges_in_tiles, max_distance=max_distance)
    return join_cells(
        cell_members, find_edges, "a bigint, b bigint", scratch, block_rows, block_rows
    )


def _assign_simhash_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    fingerprints_df = docs.select(doc_id(), *document_key(), "text").mapInArrow(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "doc_id bigint, ordinal bigint, digest bigint, node bigint",
    )
    rows = materialize(fingerprints_df)
    with Scratch(docs.sparkSession) as scratch:
        first_doc = F.min(struct("ordinal", "digest", "doc_id")).alias("first")
        nodes, n_nodes = scratch.keep_and_total(rows.groupBy("node").agg(first_doc))
        n_blocking_bytes = 2 if n_nodes <= BLOCK_ROWS * 256**2 else 3
        edges = find_similar_fingerprints(
            nodes, max_distance, n_blocking_bytes, block_rows, scratch
        )
        return rows.join(
            materialize(assign_component_leaders(nodes, edges, scratch).drop("first")),
            "node",
        )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = words.counts - widths + (words.counts > 0)
        doc_indices, starts = expand_ranges(words.firsts, n_shingles)
        shingles = words.phrases(starts, starts + widths[doc_indices])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )

        fingerprint_bytes = np.empty((len(batch), _POSITIONS), np.uint8)
        for position, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, _POSITIONS).T
        ):
            byte_counts = np.bincount(
                doc_indices * 256 + byte_values, minlength=256 * len(batch)
            )
            bit_counts = byte_counts.reshape(-1, 256) @ byte_to_bits
            fingerprint_bytes[:, position] = np.packbits(
                2 * bit_counts > n_shingles[:, None]
            )
        yield batch.drop_columns("text").append_column(
            "node", pa.array(fingerprint_bytes.view("<i8")[:, 0])
        )


def _blocking_byte_positions(n_shared: int, width: int) -> list[tuple[int, ...]]:
    """Return sets of up to `width` byte positions such that any `n_shared` positions contain a set.

    Positions are split into few enough groups that, by the pigeonhole principle, `width` shared
    positions fall in the same group. At least one shared byte stays out of the blocking key so the
    inverted index can find the pair.
    """
    width = min(width, n_shared - 1)
    if not width:
        return [()]
    n_groups = (n_shared - 1) // (width - 1) if width > 1 else 1
    n_unused = n_shared - 1 - n_groups * (width - 1)
    groups = (
        range(group, _POSITIONS - n_unused, n_groups) for group in range(n_groups)
    )
    return [positions for group in groups for positions in combinations(group, width)]


def _cell(route: tuple[int, ...]) -> str:
    """Build the SQL for a cell id: a bitmask of the `route` positions, with their bytes above it."""
    byte_exprs = (
        f"shiftleft(shiftright(node, {8 * position}) & 255, {8 * byte_offset})"
        for byte_offset, position in enumerate(route, 1)
    )
    return " | ".join([f"{sum(1 << position for position in route)}L", *byte_exprs])


def _find_edges_in_tiles(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    nodes = rows["node"].to_numpy()
    a, b, n_shared = _count_shared_bytes(rows)
    is_candidate = n_shared >= _POSITIONS - max_distance
    a, b = a[is_candidate], b[is_candidate]
    is_match = np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= max_distance

    roots = np.arange(len(rows))
    union_components(roots, a[is_match], b[is_match])
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _count_shared_bytes(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share a posting list in their tile, with their shared byte counts."""
    nodes = rows["node"].to_numpy()
    blocking_masks = rows["cell"].to_numpy() & 255
    on_left, diagonal = (np.asarray(rows[flag]) for flag in ("on_left", "diagonal"))
    tile_ids = np.searchsorted(find_tile_starts(rows), np.arange(len(rows)), "right")

    encoded_pairs = []
    for position in range(_POSITIONS):
        # Sorting by these keys makes each posting list contiguous, with left-side rows first.
        keys = (tile_ids << 9) | (((nodes >> 8 * position) & 255) << 1) | ~on_left
        postings = np.flatnonzero((blocking_masks >> position) & 1 == 0)
        postings = postings[np.argsort(keys[postings], kind="stable")]
        keys, left_offsets = keys[postings], np.flatnonzero(on_left[postings])
        right_starts, ends = (
            np.searchsorted(keys, keys[left_offsets] + step) for step in (1, 2)
        )
        starts = np.where(
            diagonal[postings[left_offsets]], left_offsets + 1, right_starts
        )
        left_indices, match_offsets = expand_ranges(starts, ends - starts)
        encoded_pairs.append(
            postings[left_offsets][left_indices] * len(rows) + postings[match_offsets]
        )

    pairs, pair_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    a, b = np.divmod(pairs, len(rows))
    return a, b, pair_counts + np.bitwise_count(blocking_masks[a])
