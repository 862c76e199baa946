"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to storage. This truncates lineage, tolerates executor loss, and gives
later joins simple inputs of known size, which Spark can broadcast or split as needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carefold.operators.frames import union_all
from carefold.operators.skew import prepare_for_skew_join
from carefold.session import shuffle_partitions
from carefold.sources.scratch import Scratch, materialize

# To limit skew, a node's outgoing edges are split across tasks in chunks of about this size.
CHUNK_LINKS = 20_000

# Target rows per cached partition, so that small graphs use fewer partitions.
ROWS_PER_TASK = 50_000

# Interval, in hops, at which breadth-first search prunes visited nodes.
PRUNE_EVERY = 6


@contextmanager
def _cache_partitioned(rows: DataFrame, n_rows: int, *keys: str) -> Iterator[DataFrame]:
    """Cache `rows` partitioned by the join `keys`, so each iteration only shuffles the other side."""
    n_partitions = min(
        shuffle_partitions(rows.sparkSession), n_rows // ROWS_PER_TASK + 1
    )
    cached_df = (
        rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, a member node's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a nearby
    node with a low hash. The graph shrinks by a constant factor per iteration, so even a long chain
    takes a logarithmic number of iterations. Self-loops are ignored.
    """
    with Scratch(edges.sparkSession) as scratch:
        merges = []
        edges, n_edges = scratch.keep_and_total(_normalize_edges(edges))
        while n_edges or not merges:
            merges.append(scratch.keep(_find_merge_targets(edges, seed=len(merges))))
            for endpoint in ("a", "b"):
                merge_targets = merges[-1].withColumnRenamed("node", endpoint)
                edges = (
                    edges.join(merge_targets, endpoint)
                    .drop(endpoint)
                    .withColumnRenamed("component", endpoint)
                )
            edges, n_edges = scratch.keep_and_total(_normalize_edges(edges))

        labels = merges.pop()
        for merge in reversed(merges):
            resolved_labels = labels.toDF("component", "merged_into")
            labels = merge.join(resolved_labels, "component", "left").selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's merge target by twice following the lowest-hash neighbour, itself included."""
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    pointers = prepare_for_skew_join(
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS choice"
        )
        .groupBy("node")
        .agg(expr(f"min_by(choice, xxhash64({seed}, choice)) AS via")),
        "node",
    )
    return pointers.join(pointers.toDF("via", "component"), "via").drop("via")


def nearest_sources(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search where nodes are neighbours if they share a group.

    `members` contains (`node`, `group`) pairs and `sources` contains distinct `node` values. Returns
    `node`, `hops` and the lowest `source` at that distance for every reachable node. Traversing via
    groups avoids generating all pairs of members. Each hop takes one iteration.
    """
    with Scratch(members.sparkSession) as scratch:
        initial_frontier = sources.selectExpr("node", "0 AS hops", "node AS source")
        frontier, frontier_size = scratch.keep_and_total(initial_frontier)
        levels = [frontier]
        while frontier_size:
            if levels_to_prune := levels[-PRUNE_EVERY - 1 : -1]:
                members = members.join(union_all(levels_to_prune), "node", "left_anti")
            members, n_members = scratch.keep_and_total(members)
            with _cache_partitioned(members, n_members, "group") as members_by_group:
                for _ in range(PRUNE_EVERY):
                    frontier, frontier_size = scratch.keep_and_total(
                        _expand_frontier(levels, members, members_by_group)
                    )
                    if not frontier_size:
                        break
                    levels.append(frontier)
        return materialize(union_all(levels))


def _expand_frontier(
    levels: list[DataFrame], members: DataFrame, members_by_group: DataFrame
) -> DataFrame:
    min_source = expr("min(source) AS source")
    groups = members.join(levels[-1], "node").groupBy("group").agg(min_source)
    neighbours = members_by_group.join(groups, "group").groupBy("node").agg(min_source)
    # Any visited neighbour of the frontier must be in one of the last two levels.
    unvisited = neighbours.join(union_all(levels[-2:]), "node", "left_anti")
    return unvisited.selectExpr("node", f"{len(levels)} AS hops", "source")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from (`source`, `target`, `weight`) edges.

    Scores start uniform and always sum to 1. Scores of dangling nodes are redistributed evenly.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, n_edges = scratch.keep_and_total(edges)
        endpoints = edges.selectExpr(
            "stack(2, source, weight, target, 0L) AS (source, weight)"
        )
        chunk_count = expr(f"count(*) div {CHUNK_LINKS} + 1 AS chunks")
        nodes = scratch.keep(
            endpoints.groupBy("source").agg(expr("sum(weight) AS sent"), chunk_count)
        )
        n_nodes = max(nodes.count(), 1)
        transitions = edges.join(nodes, "source").selectExpr(
            "source AS node",
            "pmod(hash(target), chunks) AS chunk",
            "target",
            "weight / sent AS share",
            "0L AS target_chunks",
        )
        # A zero-weight self-loop carries each node and its chunk count into the next iteration.
        transitions = transitions.union(
            nodes.selectExpr("source", "0L", "source", "0D", "chunks")
        )

        scores = nodes.selectExpr(
            "source AS node", "chunks", f"1D / {n_nodes} AS score"
        )
        with _cache_partitioned(
            transitions, n_edges + n_nodes, "node", "chunk"
        ) as transitions:
            for _ in range(iterations):
                scores = _propagate_scores(
                    scores, transitions, damping, n_nodes, scratch
                )
        return materialize(scores.select("node", "score"))


def _propagate_scores(
    scores: DataFrame,
    transitions: DataFrame,
    damping: float,
    n_nodes: int,
    scratch: Scratch,
) -> DataFrame:
    scores_by_chunk = scores.selectExpr(
        "node", "explode(sequence(0, chunks - 1)) AS chunk", "score"
    )
    contributions = (
        transitions.join(scores_by_chunk, ["node", "chunk"])
        .groupBy("target")
        .agg(
            expr(f"{damping}D * sum(score * share) AS received"),
            expr("max(target_chunks) AS chunks"),
        )
    )
    contributions, propagated_mass = scratch.keep_and_total(contributions, "received")
    # Redistribute the remaining mass (teleportation and dangling nodes) evenly.
    base_score = (1 - propagated_mass) / n_nodes
    return contributions.selectExpr(
        "target AS node", "chunks", f"received + {base_score}D AS score"
    )
