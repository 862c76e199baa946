from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carefold.llm.embedding_dedup import find_candidate_cells, cluster_embeddings
from carefold.llm.queries import embedding_duplicates, read_table
from tests.llm.corpora import collect_multiset, min_reachable_ids, write_table


def write_vectors(data_dir, rows, element_type=pa.float32()):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(element_type)),
        **dict.fromkeys(
            ["node", "cell", "ok", "kept"], pa.array(["extra"] * len(rows), pa.string())
        ),
    }
    return write_table(data_dir, "embeddings", pa.table(columns))


@pytest.mark.parametrize(
    "width, min_cosine, block_rows", [(3, 0.99, 16), (8, 0.9, 40), (64, 0.9, 999)]
)
def test_clusters_match_brute_force(spark, tmp_path, width, min_cosine, block_rows):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(450, width))
    points[:150] = points[0] + rng.normal(size=(150, width)) * 0.36
    points[150:170] = points[170]
    points = points.astype(np.float32).astype(np.float64)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    ids = rng.permutation(450).tolist()
    cluster_ids = min_reachable_ids(ids, zip(*np.nonzero(adjacency)))

    data_dir = write_vectors(tmp_path, list(zip(ids, points.tolist())))
    result_df = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine, block_rows
    )
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        cluster_ids,
        np.equal(ids, cluster_ids).tolist(),
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        # The cosine similarity of this pair is exactly 0.9.
        *[(20, [3.0, 1.0, 0.0]), (21, [3.0, 0.0, 1.0])],
        *[
            (30, [1e300, 0.0]),
            (31, [1e-300, 0.0]),
            (31, [1e-300, 0.0]),
            (None, [1.0, 0.0]),
        ],
        *[(40, [1.0]), (50, [1.0] * 20_000), (None, None)],
    ]
    assert collect_multiset(
        embedding_duplicates(spark, write_vectors(tmp_path, rows, pa.float64()))
    ) == Counter(
        [
            *((n, 0, n, True) for n in [*range(12), 40, 50]),
            *[(20, 1, 20, True), (21, 1, 20, False), (None, 0, None, False)],
            *[
                (30, 3, 30, True),
                (31, 3, 30, False),
                (31, 3, 30, False),
                (None, 3, 30, False),
            ],
        ]
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert embedding_duplicates(spark, write_vectors(tmp_path, [])).collect() == []


def test_close_pairs_are_compared_in_one_cell_and_most_cells_are_pruned():
    points = np.random.default_rng(0).uniform(size=(400, 2))
    assigned_cells, probe_mask = find_candidate_cells(points, points[:30], radius=0.05)
    for a, b in combinations(range(400), 2):
        if (
            assigned_cells[a] != assigned_cells[b]
            and np.linalg.norm(points[a] - points[b]) <= 0.05
        ):
            assert probe_mask[a, assigned_cells[b]] != probe_mask[b, assigned_cells[a]]
    assert probe_mask.mean() < 0.1
