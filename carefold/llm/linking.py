"""Skew-tolerant self-joins within cells, and connected components of the resulting edges.

An oversized cell is hash-partitioned into blocks, and each pair of blocks forms a tile that one task
joins independently. Tasks return a spanning forest instead of all edges, so the row count for a
dense cluster scales with the number of members in its tiles rather than the number of pairs.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from carefold.llm.batches import find_run_starts
from carefold.operators.graph import connected_components
from carefold.session import shuffle_partitions
from carefold.sources.scratch import Scratch

TILE_KEY_COLUMNS = ("cell", "left_block", "right_block")


def join_cells(
    members_df: DataFrame,
    join_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    scratch: Scratch,
    block_rows: int,
    batch_rows: int = 1,
) -> DataFrame:
    """Apply `join_fn` to the tiles of `members_df`, which has a bigint `cell`, `node` and `visitor`.

    `join_fn` receives complete tiles, with small tiles batched up to about `batch_rows` rows. Within
    each tile it must compare the `on_left` rows with the remaining rows, and with each other if the
    tile is `diagonal`. Each pair in a cell is then compared exactly once, unless both are visitors.
    """
    oversized_cells_df = scratch.keep(
        members_df.groupBy("cell")
        .agg(
            expr("count_if(NOT visitor) AS residents"),
            expr("count_if(visitor) AS visitors"),
        )
        .filter(f"residents + visitors > {block_rows}")
        .selectExpr(
            "cell",
            f"greatest(ceil(residents / {block_rows}), 1) AS n_home",
            f"ceil(visitors / {block_rows}) AS n_away",
        )
    )
    block_expr = """CASE WHEN NOT visitor THEN pmod(xxhash64(node), n_home)
                    WHEN n_away > 0 THEN n_home + pmod(xxhash64(node), n_away) ELSE 0 END"""
    tiles_df = (
        members_df.join(oversized_cells_df, "cell", "left")
        .fillna({"n_home": 1, "n_away": 0})
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other", expr("explode(sequence(0, n_home + IF(visitor, 0, n_away) - 1))")
        )
        .selectExpr(
            *members_df.drop("visitor").columns,
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
            "block <= other AND NOT visitor AS on_left",
            "block = other AS diagonal",
        )
    )
    return (
        tiles_df.repartition(
            shuffle_partitions(members_df.sparkSession), *TILE_KEY_COLUMNS
        )
        .sortWithinPartitions(*TILE_KEY_COLUMNS)
        .mapInArrow(
            lambda batches: map(join_fn, _rebatch_by_tile(batches, batch_rows)), schema
        )
    )


def find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the index of the first row of each tile."""
    return find_run_starts(*(batch[key].to_numpy() for key in TILE_KEY_COLUMNS))


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_starts = find_tile_starts(combined)
        boundaries = tile_starts[find_run_starts(tile_starts // batch_rows)]
        for start, end in pairwise(boundaries):
            yield combined.slice(start, end - start)
        pending = [combined.slice(start) for start in boundaries[-1:]]
    yield from pending


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges (`a`, `b`) into a union-find forest in place, keeping paths fully compressed."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def assign_component_leaders(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign each `node` a `leader`: the minimum `first` in its component of (`a`, `b`) edges."""
    components_df = connected_components(edges_df)
    members_df = components_df.join(nodes_df.select("node", "first"), "node")
    leaders_df = scratch.keep(
        members_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    node_leaders_df = components_df.join(leaders_df, "component").drop("component")
    return nodes_df.join(node_leaders_df, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
