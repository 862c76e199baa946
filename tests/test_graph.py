import random
from collections import defaultdict

import numpy as np
import pytest

from carefold.operators.graph import connected_components, nearest_sources, page_rank
from tests.building import make_dataframe
from tests.comparison import collect_sorted_rows


def reference_bfs(groups, sources):
    """Return each reachable node's hop count and nearest source, breaking ties by lowest ID."""
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    visited = frontier = {node: (0, node) for node in sources}
    while frontier:
        candidates = sorted(
            (label, neighbour)
            for n, label in frontier.items()
            for neighbour in neighbours[n]
        )
        frontier = {
            n: (hops + 1, root)
            for (hops, root), n in reversed(candidates)
            if n not in visited
        }
        visited = visited | frontier
    return visited


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(500)] + [(-1, -n) for n in range(1, 400)]
    edges += [tuple(rng.sample(range(2**62, 2**62 + 300), 2)) for _ in range(150)]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, "a long, b long"))
    ):
        members[component].add(node)
    assert set().union(*members.values()) == {node for edge in edges for node in edge}
    assert all(
        nodes == reference_bfs(edges, [component]).keys()
        for component, nodes in members.items()
    )


@pytest.mark.parametrize("sources", [[], [0], [0, 17, 40, 999]])
def test_nearest_sources_matches_reference_bfs(spark, monkeypatch, sources):
    monkeypatch.setattr("carefold.operators.graph.PRUNE_EVERY", 2)
    rng = random.Random(4)
    groups = [rng.sample(range(200), rng.choice([1, 2, 2, 3, 5])) for _ in range(110)]
    groups.append([0, *range(150, 190)])
    memberships = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    sources_df = make_dataframe(spark, list(zip(sources)), "node long")
    result_df = nearest_sources(
        make_dataframe(spark, memberships, "node long, group long"), sources_df
    )
    assert collect_sorted_rows(result_df) == sorted(
        (n, *label) for n, label in reference_bfs(groups, sources).items()
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, monkeypatch, iterations):
    monkeypatch.setattr("carefold.operators.graph.CHUNK_LINKS", 5)
    rng = random.Random(5)
    n_nodes = 40
    weights = np.zeros((n_nodes, n_nodes))
    weights[0, 1:] = 1
    for _ in range(50):
        weights[rng.randrange(1, 25), rng.randrange(1, n_nodes)] = rng.randrange(1, 9)
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]

    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(n_nodes, 1 / n_nodes)
    for _ in range(iterations):
        expected = 0.2 / n_nodes + 0.8 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = make_dataframe(spark, edges, "source long, target long, weight long")
    scores_df = page_rank(edges_df, iterations, damping=0.8)
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )
