"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, cosine similarity >= t is equivalent to distance <= r = sqrt(2 - 2t). Each vector
is assigned to the Voronoi cell of its nearest pivot. If x and y are within r, the triangle
inequality puts y's pivot at most 2r further from x than x's own. So x is replicated only to cells
within that bound, and cells are joined independently. Pivot choice affects cost, never the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from carefold.llm.batches import lengths_to_offsets
from carefold.llm.linking import join_cells, union_components, assign_component_leaders
from carefold.sources.scratch import Scratch, materialize

MIN_COSINE = 0.9
BLOCK_ROWS = 8192

# Pivots are sent to every task. Beyond this limit, cells grow and are split into tiles instead.
MAX_PIVOTS = 4096

# Well above any rounding error. Bounds are relaxed by this much, and borderline pairs recomputed.
_FLOAT_TOLERANCE = 1e-6

_MATMUL_BATCH_ROWS = 256


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows whose float64 cosine similarity is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` to other rows, `component_id` (the smallest
    id in its connected component) and `kept` (whether that id is its own). Embeddings that are
    null, empty, all zero, or contain a null or non-finite value are never linked, nor are pairs of
    different dimensions. Duplicate rows link to each other. Rows with a null id are linked but
    never kept. Other columns are ignored, and empty input gives an empty result.
    """
    is_valid = """forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
                AND exists(embedding, x -> x != 0)"""
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", f"({is_valid}) IS TRUE AS ok"
    )
    valid = rows.filter("ok")
    with Scratch(vectors.sparkSession) as scratch:
        nodes, n_nodes = scratch.keep_and_total(
            valid.groupBy("embedding")
            .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        pivots = _choose_pivots(
            nodes, n_nodes, min(2 * n_nodes // block_rows + 1, MAX_PIVOTS)
        )
        links = scratch.keep(
            _range_join(nodes, pivots, min_cosine, block_rows, scratch)
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = materialize(
            assign_component_leaders(
                nodes, links.selectExpr("node AS a", "root AS b"), scratch
            )
            .join(degrees, "node", "left")
            .selectExpr(
                "embedding", "coalesce(n_links, 0) + copies - 1 AS n_links", "leader"
            )
        )
    clustered = valid.join(components, "embedding").selectExpr(
        "vec_id", "n_links", "leader"
    )
    invalid = rows.filter("NOT ok").selectExpr("vec_id", "0L", "vec_id")
    return clustered.union(invalid).selectExpr(
        "vec_id",
        "n_links",
        "leader AS component_id",
        "(vec_id = leader) IS TRUE AS kept",
    )


def _choose_pivots(nodes: DataFrame, n_nodes: int, n_pivots: int) -> np.ndarray:
    """Sample pivot vectors by hash, so that dense regions get more pivots."""
    sample_key = pmod(xxhash64("embedding"), lit(max(n_nodes, 1)))
    sampled = (
        nodes.filter(sample_key < 2 * n_pivots + 8).orderBy(sample_key).limit(n_pivots)
    )
    embeddings = sampled.select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(embeddings):
        return np.zeros((1, 1))
    return _project(
        embeddings, pc.mode(pc.list_value_length(embeddings))[0]["mode"].as_py()
    )


def _range_join(
    nodes: DataFrame,
    pivots: np.ndarray,
    min_cosine: float,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return, per tile, each linked `node` with its linked row count and local component `root`."""
    vectors = nodes.select("node", "copies", "embedding")
    schema = vectors.withColumn("cells", lit(None).cast("array<bigint>")).schema
    assign_cells = partial(
        _assign_cells, pivots=pivots, radius=np.sqrt(max(2 - 2 * min_cosine, 0))
    )
    members = (
        scratch.keep(vectors.mapInArrow(assign_cells, schema))
        .selectExpr(*vectors.columns, "posexplode(cells) AS (place, cell)")
        .selectExpr(*vectors.columns, "cell", "place > 0 AS visitor")
    )
    link_tile = partial(_link_tile, min_cosine=min_cosine)
    return join_cells(
        members, link_tile, "node long, root long, n_links long", scratch, block_rows
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors, scaling each by a power of two so squares cannot overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return unit vectors resized to `width` for routing. Resizing never increases a distance."""
    dims = pc.list_value_length(embeddings).to_numpy()
    points = np.zeros((len(embeddings), width))
    for dim in np.unique(dims):
        mask = dims == dim
        points[mask, :dim] = _normalize_rows(
            _to_scaled_matrix(embeddings.filter(mask))
        )[:, :width]
    return points


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's primary cell and a mask of the other cells it must be replicated to."""
    sq_dists = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    dists = np.sqrt(np.maximum(sq_dists, 0))
    primary = dists.argmin(axis=1)
    in_range = dists <= dists.min(axis=1, keepdims=True) + 2 * radius + _FLOAT_TOLERANCE

    # A match lies beyond the hyperplane bisecting the two pivots, which must be within `radius`.
    sq_norms = (pivots**2).sum(axis=1)
    pivot_dists = np.sqrt(
        np.maximum(
            sq_norms[primary, None] + sq_norms - 2 * pivots[primary] @ pivots.T, 0
        )
    )
    in_range &= (
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= 2 * radius * pivot_dists + _FLOAT_TOLERANCE
    )

    # Replicate in only one direction per pair of cells. Alternate the direction to balance load.
    offsets = np.arange(len(pivots)) - primary[:, None]
    return primary, in_range & (offsets != 0) & ((offsets > 0) == (offsets % 2 == 0))


def _assign_cells(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, radius: float
) -> Iterator[pa.RecordBatch]:
    """Add each vector's `cells`, primary first. Vectors of different dimensions share no cells."""
    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            rows = batch.slice(start, _MATMUL_BATCH_ROWS)
            points = _project(rows["embedding"], pivots.shape[1])
            primary, replica_mask = find_candidate_cells(points, pivots, radius)
            row_idx, col_idx = np.nonzero(
                np.column_stack([np.ones(len(rows), bool), replica_mask])
            )
            dims = pc.list_value_length(rows["embedding"]).to_numpy().astype(np.int64)
            cells = dims[row_idx] * len(pivots) + np.where(
                col_idx, col_idx - 1, primary[row_idx]
            )
            offsets = lengths_to_offsets(np.bincount(row_idx)).astype(np.int32)
            yield rows.append_column("cells", pa.ListArray.from_arrays(offsets, cells))


def _link_tile(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    tile = tile.sort_by([("on_left", "descending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_left = tile["on_left"].true_count
    is_diagonal = tile["diagonal"][0].as_py()
    matrix = _to_scaled_matrix(tile["embedding"])
    unit_vectors = _normalize_rows(matrix)

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for start in range(0, n_left, _MATMUL_BATCH_ROWS):
        left = slice(start, min(start + _MATMUL_BATCH_ROWS, n_left))
        right = slice(start if is_diagonal else n_left, len(tile))
        a, b = _find_similar_pairs(matrix, unit_vectors, left, right, min_cosine)
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        union_components(roots, a, b)
    links = pa.record_batch({"node": nodes, "root": nodes[roots], "n_links": n_links})
    return links.filter(n_links > 0)


def _find_similar_pairs(
    matrix: np.ndarray,
    unit_vectors: np.ndarray,
    left: slice,
    right: slice,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs a < b from two row slices with cosine similarity >= `min_cosine`."""
    similarities = unit_vectors[left] @ unit_vectors[right].T
    candidates = np.flatnonzero(similarities >= min_cosine - _FLOAT_TOLERANCE)
    a, b = np.unravel_index(candidates, similarities.shape)
    a = a + left.start
    b = b + right.start
    cosines = similarities.ravel()[candidates]

    # Matmul rounding varies between tiles, so recompute borderline pairs for deterministic results.
    borderline = np.flatnonzero(cosines < min_cosine + _FLOAT_TOLERANCE)
    for start in range(0, len(borderline), _MATMUL_BATCH_ROWS):
        pairs = borderline[start : start + _MATMUL_BATCH_ROWS]
        x, y = matrix[a[pairs]], matrix[b[pairs]]
        cosines[pairs] = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    is_match = (cosines >= min_cosine) & (a < b)
    return a[is_match], b[is_match]
