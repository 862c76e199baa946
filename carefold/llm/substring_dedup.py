"""Exact substring deduplication of a corpus, using one FM-index per shard.

Querying every document against every shard would be quadratic, so data is sharded by content:

1. The *anchor* (minimizer) of a window is the minimum hash of its shorter n-grams, so identical
   windows have the same anchor. Consecutive windows that share an anchor form a *passage*.
2. A passage whose anchor occurs only once has no duplicates. The rest are sharded by anchor.
3. Each shard indexes its distinct passages and queries all of its passages against the index. It
   emits the intervals where the matching statistics reach the window length.
4. A frequent anchor would cause skew, so its n passages are salted across sqrt(n) shards. Windows
   left unmatched in those shards go through a second pass, sharded by window text.

Hashes are only used for partitioning. Matching is exact, so collisions don't affect the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from carefold.llm.batches import (
    TokenizedTexts,
    slice_batches,
    lengths_to_offsets,
    find_run_starts,
    expand_ranges,
)
from carefold.llm.expressions import doc_id, document_key, deduplicate_documents
from carefold.llm.fm_index import SEPARATOR, FMIndex
from carefold.session import shuffle_partitions, temporary_settings
from carefold.sources.scratch import Scratch, materialize

WINDOW_WORDS = 20
SHARD_PASSAGES = 10_000
SALT_THRESHOLD = 256

# Longer runs of the same anchor are split to bound the depth of a shard's suffix sort and searches.
_WINDOWS_PER_PASSAGE = 32

# Each step is materialized, so its shuffle files can be deleted as soon as the write finishes.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_DOCUMENT_KEYS = ["ordinal", "digest"]
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_passages: int = SHARD_PASSAGES,
    salt_above: int = SALT_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier in the corpus.

    Earlier means a lower `doc_id`, or a lower offset in the same text. Returns one row per input
    row: `doc_id`, the deduplicated `text`, the original `n_words`, `n_removed`, and the `removed`
    word intervals (zero-based, end-exclusive). Each word is removed with its trailing whitespace.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last, and
    ties are broken by a hash of the text. Rows with the same id and text count as one document and
    get the same result. `shard_passages` and `salt_above` only affect partitioning. Other columns
    are ignored, and empty input gives an empty result.
    """
    keyed_df = docs.select(doc_id(), *document_key(), "text")
    spark = docs.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), Scratch(
        spark
    ) as scratch:
        intervals = _find_duplicate_intervals(
            keyed_df.drop("doc_id"), window, shard_passages, salt_above, scratch
        )
        matched_intervals = collect_list(struct("start", "end")).alias("matched")
        intervals_by_doc = materialize(
            intervals.groupBy(*_DOCUMENT_KEYS).agg(matched_intervals)
        )
    return (
        keyed_df.join(intervals_by_doc, _DOCUMENT_KEYS, "left")
        .drop(*_DOCUMENT_KEYS)
        .mapInArrow(
            _remove_matched_intervals,
            """doc_id bigint, text string, n_words bigint, n_removed bigint,
               removed array<struct<start: bigint, end: bigint>>""",
        )
    )


def _find_duplicate_intervals(
    texts: DataFrame,
    window: int,
    shard_passages: int,
    salt_above: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the duplicate word intervals in each document. Intervals may overlap."""
    passages, n_passages = _find_candidate_passages(texts, window, scratch)
    is_salted = col("uses") > salt_above
    salt = when(is_salted, pmod(xxhash64("digest", "start"), ceil(sqrt("uses"))))
    shard_key = xxhash64("anchor", salt)
    first_pass = _search_passages(
        passages, shard_key, is_salted, n_passages // shard_passages, window
    )
    first_pass, n_unmatched = scratch.keep_and_total(
        first_pass, "int(text IS NOT NULL)"
    )
    if not n_unmatched:
        return first_pass
    unmatched_df = first_pass.filter("text IS NOT NULL")
    second_pass = _search_passages(
        unmatched_df,
        xxhash64("text"),
        lit(False),
        n_unmatched // shard_passages,
        window,
    )
    return first_pass.filter("text IS NULL").union(second_pass)


def _find_candidate_passages(
    texts: DataFrame, window: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the passages whose `anchor` repeats in the corpus, and their approximate count."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window),
        "ordinal bigint, digest bigint, anchor bigint, uses bigint",
    )
    with Scratch(texts.sparkSession) as anchor_scratch:
        anchors = anchor_scratch.keep(anchors)
        shared_anchors, n_passages = anchor_scratch.keep_and_total(
            anchors.groupBy("anchor")
            .agg(F.sum("uses").alias("uses"))
            .filter("uses > 1"),
            "uses",
        )
        anchors_by_doc = scratch.keep(
            anchors.drop("uses")
            .join(shared_anchors, "anchor")
            .groupBy(*_DOCUMENT_KEYS)
            .agg(collect_set(struct("anchor", "uses")).alias("shared"))
        )
    passages = (
        deduplicate_documents(texts)
        .join(anchors_by_doc, _DOCUMENT_KEYS)
        .mapInArrow(
            partial(_split_into_passages, window=window),
            "ordinal bigint, digest bigint, start bigint, text string, anchor bigint, uses bigint",
        )
    )
    return passages, n_passages


def _search_passages(
    passages: DataFrame,
    shard_key: Column,
    is_salted: Column,
    n_shards: int,
    window: int,
) -> DataFrame:
    """Return matched intervals (with null `text`) and unmatched salted windows from each shard."""
    n_partitions = shuffle_partitions(passages.sparkSession)
    shard = pmod(shard_key, lit(max(n_shards, n_partitions))).alias("shard")
    return (
        passages.select(
            shard, *_DOCUMENT_KEYS, "start", "text", is_salted.alias("salted")
        )
        .repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _search_shard(table, window),
            "ordinal bigint, digest bigint, start bigint, end bigint, text string",
        )
    )


def _sliding_extreme(values: np.ndarray, width: int, reducer: np.ufunc) -> np.ndarray:
    """Return the rolling minimum or maximum over `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


class _AnchoredWindows:
    """Sliding windows with their row indices (`owners`), batch word offsets (`starts`) and `anchors`."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = TokenizedTexts(texts)
        n_windows = np.maximum(self.words.counts - window + 1, 0)
        self.owners, self.starts = expand_ranges(self.words.firsts, n_windows)

        encoded = pc.dictionary_encode(self.words.values.cast(pa.binary()))
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct_words), np.uint64)[
            encoded.indices
        ]
        padded = np.append(hashes, np.zeros(2 * window, np.uint64))
        # Trade-off: longer n-grams repeat less often by chance; shorter ones yield fewer passages.
        ngram_size = max(2 * window // 5, 1)
        ngram_hashes = np.zeros(len(hashes) + window, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes = (
                ngram_hashes + padded[offset : offset + len(ngram_hashes)]
            ) * _ODD_MULTIPLIER
        self._grams = ngram_hashes.view(np.int64)
        self._span = window - ngram_size + 1
        self.anchors = _sliding_extreme(self._grams, self._span, np.minimum)[
            self.starts
        ]

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each n-gram that anchors a window containing it."""
        padded_anchors = np.full(
            len(self._grams) + self._span - 1, np.iinfo(np.int64).min
        )
        padded_anchors[self.starts + self._span - 1] = self.anchors
        positions = np.flatnonzero(
            _sliding_extreme(padded_anchors, self._span, np.maximum) == self._grams
        )
        return (
            np.searchsorted(self.words.firsts, positions, "right") - 1,
            self._grams[positions],
        )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        row_idx, anchors = _AnchoredWindows(batch["text"], window).uses()
        run_starts = find_run_starts(row_idx, anchors)
        yield pa.record_batch(
            {
                **{key: batch[key].take(row_idx[run_starts]) for key in _DOCUMENT_KEYS},
                "anchor": anchors[run_starts],
                "uses": np.diff(run_starts, append=len(anchors)),
            }
        )


def _split_into_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        windows = _AnchoredWindows(batch["text"], window)
        run_starts = find_run_starts(windows.owners, windows.anchors)
        _, run_offsets = expand_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(windows.starts))
        )
        first_windows = np.flatnonzero(run_offsets % _WINDOWS_PER_PASSAGE == 0)
        lengths = np.diff(first_windows, append=len(windows.starts)) + window - 1

        shared_anchors = batch["shared"].flatten()
        anchor_idx = pc.index_in(
            pa.array(windows.anchors[first_windows]), shared_anchors.field("anchor")
        )
        is_shared = np.asarray(anchor_idx.is_valid())
        row_idx, starts = (
            windows.owners[first_windows[is_shared]],
            windows.starts[first_windows[is_shared]],
        )
        texts = windows.words.phrases(starts, starts + lengths[is_shared])
        yield pa.record_batch(
            {
                **{key: batch[key].take(row_idx) for key in _DOCUMENT_KEYS},
                "start": starts - windows.words.firsts[row_idx],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                **{
                    key: shared_anchors.field(key).take(anchor_idx.drop_null())
                    for key in ("anchor", "uses")
                },
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    sort_keys = [*_DOCUMENT_KEYS, "start"]
    passages = (
        shard.sort_by([(key, "ascending") for key in sort_keys])
        .combine_chunks()
        .to_batches()[0]
    )
    words = TokenizedTexts(passages["text"])
    row_idx, starts = expand_ranges(words.firsts, words.counts - window + 1)
    is_duplicate = _find_duplicate_windows(
        passages["text"], words, row_idx, starts + window, window
    )

    run_starts = find_run_starts(row_idx, is_duplicate)
    run_lengths = np.diff(run_starts, append=len(row_idx))[is_duplicate[run_starts]]
    unmatched_idx = np.flatnonzero(
        ~is_duplicate & np.asarray(passages["salted"])[row_idx]
    )
    output_idx = np.concatenate([run_starts[is_duplicate[run_starts]], unmatched_idx])
    lengths = np.concatenate([run_lengths, np.ones_like(unmatched_idx)]) + window - 1
    texts = [None] * len(run_lengths)
    texts += words.phrases(starts[unmatched_idx], starts[unmatched_idx] + window)
    doc_offsets = (
        starts[output_idx]
        + (passages["start"].to_numpy() - words.firsts)[row_idx[output_idx]]
    )
    return pa.table(
        {
            **{key: passages[key].take(row_idx[output_idx]) for key in _DOCUMENT_KEYS},
            "start": doc_offsets,
            "end": doc_offsets + lengths,
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


def _find_duplicate_windows(
    texts: pa.Array,
    words: TokenizedTexts,
    row_idx: np.ndarray,
    ends: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the windows, given by row index and end offset, that also occur earlier.

    The passages must be sorted in corpus order.
    """
    word_ids = pc.dictionary_encode(words.values).indices.to_numpy() + 1
    passage_ends = words.firsts + words.counts

    # Only the first copy of a passage is indexed. Its windows must match before their own position
    # in the index, while windows of later copies can match anywhere in the preceding passages.
    is_indexed = np.zeros(len(texts), bool)
    is_indexed[np.unique(pc.dictionary_encode(texts).indices, return_index=True)[1]] = (
        True
    )
    separator_offsets = lengths_to_offsets(words.counts[is_indexed])[1:]
    index = FMIndex(
        np.insert(
            word_ids[np.repeat(is_indexed, words.counts)], separator_offsets, SEPARATOR
        )
    )
    index_offsets = lengths_to_offsets((words.counts + 1) * is_indexed)[row_idx]
    upper_bounds = index_offsets + (ends - words.firsts[row_idx]) * is_indexed[row_idx]

    # A single backward search from the end of a passage resolves every window its match covers.
    is_last = ends == passage_ends[row_idx]
    match_lengths = index.matching_statistics(
        word_ids, passage_ends, words.counts, upper_bounds[is_last]
    )
    is_duplicate = ends - window >= (passage_ends - match_lengths)[row_idx]
    pending = np.flatnonzero(~is_duplicate & ~is_last)
    max_lengths = np.full(len(pending), window)
    is_duplicate[pending] = (
        index.matching_statistics(
            word_ids, ends[pending], max_lengths, upper_bounds[pending]
        )
        >= window
    )
    return is_duplicate


def _remove_matched_intervals(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        n_words = TokenizedTexts(batch["text"]).counts
        row_idx, starts, ends = _merge_intervals(batch["matched"], n_words)
        offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(batch)))
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for row in np.unique(row_idx):
            row_slice = slice(offsets[row], offsets[row + 1])
            texts[row] = _remove_word_ranges(
                texts[row], starts[row_slice], ends[row_slice]
            )
        removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": n_words,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
                "removed": pa.ListArray.from_arrays(offsets.astype(np.int32), removed),
            }
        )


def _merge_intervals(
    intervals: pa.ListArray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent intervals and return row indices, starts and ends."""
    # Use global offsets with a gap after each row, so intervals never merge across rows.
    row_offsets = lengths_to_offsets(n_words + 1)
    shifts = row_offsets[pc.list_parent_indices(intervals)]
    start_counts, end_counts = (
        np.bincount(
            intervals.flatten().field(endpoint).to_numpy() + shifts,
            minlength=row_offsets[-1],
        )
        for endpoint in ("start", "end")
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    row_idx = np.searchsorted(row_offsets, boundaries[::2], "right") - 1
    return (
        row_idx,
        boundaries[::2] - row_offsets[row_idx],
        boundaries[1::2] - row_offsets[row_idx],
    )


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    boundaries = np.flatnonzero(
        np.diff(_IS_WHITESPACE[np.frombuffer(text, np.uint8)], prepend=True)
    )
    byte_offsets = np.append(boundaries[::2], len(text))
    retained_ranges = zip([0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)])
    return b"".join(text[start:end] for start, end in retained_ranges)
