import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from carefold.llm import simhash
from carefold.llm.queries import simhash_duplicates
from carefold.sources.literals import literal_table
from carefold.sources.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    min_reachable_ids,
    generate_prose,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(ids, fingerprints, max_distance=4):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return min_reachable_ids(ids, edges)


def make_near_duplicates():
    rows = [
        (n, f"{generate_prose(n % 6, 300)} {generate_prose(n, n % 5)}")
        for n in range(90)
    ]
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (-5, generate_prose(1, 300).upper()),
        (100, generate_prose(9, 250_000)),
    ]


def test_groups_match_brute_force(spark, folder_of):
    rows = make_near_duplicates()
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    group_ids = reference_groups(ids, fingerprints)
    assert len(set(group_ids)) < len(set(fingerprints))
    expected = Counter(zip(ids, (f"{value:016x}" for value in fingerprints), group_ids))
    assert collect_multiset(simhash_duplicates(spark, folder_of(rows))) == expected


def test_deduplication_keeps_one_original_row_per_group(docs_of):
    rows = make_near_duplicates()
    group_ids = reference_groups(
        [row[0] for row in rows], [reference_fingerprint(row[1]) for row in rows]
    )
    docs_df = docs_of(rows)
    deduplicated_rows = collect_multiset(simhash.drop_near_duplicates(docs_df))
    assert deduplicated_rows <= collect_multiset(docs_df)
    # ID 9007 has two different texts, which fall into separate groups.
    assert Counter(row[0] for row in deduplicated_rows.elements()) == Counter(
        [*set(group_ids), 9007]
    )


@pytest.mark.parametrize(
    "distance, route_bytes, block_rows",
    [(4, 2, 7), (4, 3, 1024), (3, 1, 20), (7, 2, 100)],
)
def test_connected_components_are_independent_of_partitioning(
    spark, distance, route_bytes, block_rows
):
    rng = random.Random(distance)
    fingerprints = set()
    # Worst-case pairs differ by one bit per byte, in as many bytes as the Hamming distance allows.
    for n_bytes in (distance, distance + 1):
        for positions in combinations(range(8), n_bytes):
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base ^ sum(1 << 8 * p + rng.randrange(8) for p in positions),
            }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(200)
    }
    nodes = sorted(value - 2**63 for value in fingerprints)

    with Scratch(spark) as scratch:
        nodes_df = literal_table(spark, zip(nodes), "node bigint")
        edges = simhash.find_similar_fingerprints(
            nodes_df, distance, route_bytes, block_rows, scratch
        ).collect()
    group_ids = min_reachable_ids(
        nodes, ((nodes.index(a), nodes.index(b)) for a, b in edges)
    )
    assert group_ids == reference_groups(nodes, nodes, distance)
