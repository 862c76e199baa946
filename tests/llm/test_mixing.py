from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from carefold.llm.mixing import (
    MixtureConfig,
    allocate_token_budget,
    sample_mixture,
    mix_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_prose

A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "fr", "a")
D = ("books", "en", "c")
SINGLE_EPOCH_RECIPE = MixtureConfig(max_epochs=1)


def test_weights_multiply_across_hierarchy_levels():
    config = MixtureConfig({("web",): 3, ("*", "en"): 2, ("web", "en", "b"): 4})
    assert allocate_token_budget(400, dict.fromkeys([A, B, C, D], 999), config) == {
        A: 40,
        B: 160,
        C: 100,
        D: 100,
    }


@pytest.mark.parametrize(
    "supply, shares",
    [
        ((10, 999, 999, 999), (10, 190, 200, 400)),
        ((10, 20, 999, 999), (10, 20, 370, 400)),
        ((10, 20, 30, 999), (10, 20, 30, 740)),
        ((10, 20, 30, 40), (10, 20, 30, 40)),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(supply, shares):
    assert (
        tuple(
            allocate_token_budget(
                800, dict(zip([A, B, C, D], supply)), SINGLE_EPOCH_RECIPE
            ).values()
        )
        == shares
    )


@settings(database=None, deadline=None)
@given(st.integers(0, 500), st.lists(st.integers(0, 99), min_size=4, max_size=4))
def test_budget_is_fully_allocated_up_to_capacity(budget, token_counts):
    supply = dict(zip([A, B, C, D], token_counts))
    shares = allocate_token_budget(
        budget,
        supply,
        MixtureConfig({("web", "fr"): 0, ("books",): 0.3}, max_epochs=1.5),
    )
    capacity = {
        leaf: 0 if leaf == C else int(1.5 * tokens) for leaf, tokens in supply.items()
    }
    assert sum(shares.values()) == min(budget, sum(capacity.values()))
    assert all(0 <= shares[leaf] <= capacity[leaf] for leaf in supply)


def test_each_leaf_samples_shortest_prefix_that_meets_its_budget(docs_of):
    sources = ["hot"] * 7 + ["b", "c", None]
    rows = [
        (n, generate_prose(n, 1 + n % 17), ["en", "fr", None][n % 3], sources[n % 10])
        for n in range(600)
    ]
    config = MixtureConfig({("books",): 0.4}, {"c": "books"}, max_epochs=3, seed=7)
    columns = (
        "domain",
        "document.lang",
        "document.source",
        "epoch",
        "draw",
        "n_tokens",
    )

    rows_by_leaf = defaultdict(list)
    for row in collect_multiset(
        sample_mixture(docs_of(rows), config, budget=10**9), *columns
    ):
        rows_by_leaf[row[:3]].append(row)
    supply = {
        leaf: sum(row[-1] for row in leaf_rows) // 3
        for leaf, leaf_rows in rows_by_leaf.items()
    }
    expected = Counter()
    for leaf, remaining_tokens in allocate_token_budget(
        sum(supply.values()), supply, config
    ).items():
        for row in sorted(rows_by_leaf[leaf], key=lambda row: row[3:5]):
            expected[row] += remaining_tokens > 0
            remaining_tokens -= row[-1]

    assert (
        collect_multiset(sample_mixture(docs_of(rows[::-1], parts=5), config), *columns)
        == +expected
    )
    assert {row[3] for row in +expected} == {0, 1, 2}
    assert (
        collect_multiset(
            sample_mixture(docs_of(rows), replace(config, seed=8)), *columns
        )
        != +expected
    )


def test_edge_case_rows_are_preserved_unless_they_have_no_tokens(docs_of):
    docs_df = docs_of([*EDGE_CASE_ROWS, (1, generate_prose(1, 100_000), None, None)])
    mixed_df = mix_documents(docs_df, SINGLE_EPOCH_RECIPE)
    assert mixed_df.columns == docs_df.columns and collect_multiset(
        mixed_df
    ) == collect_multiset(docs_df.filter(r"text RLIKE '\\S'"))


def test_accepts_precomputed_token_count_column(docs_of):
    docs_df = docs_of([(n, "text") for n in range(20)]).withColumn("n_tokens", lit(10))
    assert (
        mix_documents(
            docs_df, SINGLE_EPOCH_RECIPE, budget=31, tokens=col("n_tokens")
        ).count()
        == 4
    )
