"""Sample sources to target mixture weights using hierarchical token budget allocation.

The token budget is allocated top-down over a tree of domains, languages and sources. A node's
shortfall is redistributed to its siblings, and only propagates to the parent if they can't cover
it. Each leaf then samples its documents in seeded random epochs until its allocation is used up.
Text is never shuffled: a leaf's sample is defined by a number of full epochs and a cutoff in the
next epoch.
"""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from carefold.llm.expressions import (
    alias_passthrough_columns,
    document_key,
    restore_passthrough_columns,
    text_or_empty,
    with_computed_columns,
    words,
)
from carefold.sources.literals import literal_table
from carefold.sources.scratch import Scratch, materialize

Path = tuple[str | None, ...]

# The allocation is computed on the driver and broadcast, so larger trees are rejected.
MAX_LEAVES = 100_000


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target data mixture.

    `weights` maps a node's path to its weight relative to its siblings: `("web",)`, `("web", "fr")`
    or `("web", "fr", "forums")`. The wildcard paths `("*", "fr")` and `("*", "*", "forums")` match
    any ancestors. Weights default to 1, and 0 excludes a node. `domains` maps sources to domains.
    `max_epochs` caps the number of passes over each leaf and may be fractional.
    """

    weights: Mapping[Path, float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self):
        if min([self.max_epochs, *self.weights.values()]) < 0:
            raise ValueError("Weights and epochs can't be negative.")

    def weight(self, node: Path) -> Fraction:
        wildcard_path = ("*",) * (len(node) - 1) + node[-1:]
        return Fraction(str(self.weights.get(node, self.weights.get(wildcard_path, 1))))


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    budget: int | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents by `lang` and `source`, returning one row per sampled occurrence.

    Returns the full input row as `document`, with its `domain`, `n_tokens`, zero-based `epoch` and
    `draw`, its sort key within that epoch. `tokens` is the token count expression and defaults to
    the word count. `budget` defaults to the total input tokens, and is met as far as `max_epochs`
    allows.

    Documents are never truncated: the one that exhausts a leaf's budget is included in full.
    Duplicate rows each count toward the budget and are sampled together. A null language or source
    is treated as a regular node, and null ids are allowed. Rows without tokens, such as null or
    empty texts, are never sampled. The result is deterministic for the same rows and seed,
    regardless of row order or partitioning. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    leaf_docs = _assign_leaves(
        docs, config, size(words(text_or_empty())) if tokens is None else tokens
    )
    with Scratch(spark) as scratch:
        token_counts = scratch.keep(leaf_docs.select("leaf", "digest", "n_tokens"))
        plan = _build_sampling_plan(token_counts, config, budget)
        cutoffs = _compute_sampling_cutoffs(
            token_counts.join(broadcast(plan), "leaf"), config.seed
        )
        plan = materialize(
            plan.select("leaf", "whole_epochs").join(cutoffs, "leaf", "left")
        )

    within_cutoff = _sampling_hash(config.seed, "whole_epochs") <= col("cut_off")
    document = struct(*restore_passthrough_columns(docs)).alias("document")
    return (
        leaf_docs.join(broadcast(plan), "leaf")
        .withColumn(
            "n_draws", col("whole_epochs") + when(within_cutoff, 1).otherwise(0)
        )
        .filter("n_draws > 0")
        .withColumn("epoch", expr("explode(sequence(0L, n_draws - 1))"))
        .select(
            document,
            "domain",
            "n_tokens",
            "epoch",
            _sampling_hash(config.seed, "epoch"),
        )
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig,
    budget: int | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row of `docs` as many times as `sample_mixture` samples it."""
    return sample_mixture(docs, config, budget, tokens).select("document.*")


def allocate_token_budget(
    budget: int, available_tokens: Mapping[Path, int], config: MixtureConfig
) -> dict[Path, int]:
    """Split `budget` into integer allocations per leaf, given each leaf's available tokens."""

    def get_capacity(leaf: Path) -> int:
        is_excluded = any(
            not config.weight(leaf[: depth + 1]) for depth in range(len(leaf))
        )
        return (
            0
            if is_excluded
            else int(available_tokens[leaf] * Fraction(str(config.max_epochs)))
        )

    capacities = {
        leaf: capacity
        for leaf in sorted(available_tokens, key=repr)
        if (capacity := get_capacity(leaf))
    }
    allocations = {(): budget}
    for depth in range(len(next(iter(capacities), ()))):
        capacities_by_parent = defaultdict(lambda: defaultdict(int))
        for leaf, capacity in capacities.items():
            capacities_by_parent[leaf[:depth]][leaf[: depth + 1]] += capacity
        for parent, child_capacities in capacities_by_parent.items():
            allocations.update(
                _allocate_among_siblings(allocations[parent], child_capacities, config)
            )
    return {leaf: allocations.get(leaf, 0) for leaf in available_tokens}


def _allocate_among_siblings(
    budget: int, capacities: Mapping[Path, int], config: MixtureConfig
) -> dict[Path, int]:
    """Allocate by weight, most capacity-constrained first, so the others absorb any shortfall."""
    weights = {node: config.weight(node) for node in capacities}
    remaining_weight = sum(weights.values())
    allocations = {}
    for node in sorted(capacities, key=lambda node: capacities[node] / weights[node]):
        allocations[node] = min(
            capacities[node], -(-budget * weights[node] // remaining_weight)
        )
        budget -= allocations[node]
        remaining_weight -= weights[node]
    return allocations


def _assign_leaves(docs: DataFrame, config: MixtureConfig, tokens: Column) -> DataFrame:
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    domain_by_source = from_json(
        lit(json.dumps(dict(config.domains))), "map<string, string>"
    )
    domain = coalesce(domain_by_source[source], lit(config.default_domain))
    leaf_docs = docs.select(
        *alias_passthrough_columns(docs),
        domain.alias("domain"),
        to_json(array(domain, lang, source)).alias("leaf"),
        tokens.cast("bigint").alias("tokens"),
        *document_key(),
    )
    return with_computed_columns(leaf_docs, n_tokens=col("tokens")).filter(
        "n_tokens > 0"
    )


def _sampling_hash(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed), epoch_col, "digest").alias("draw")


def _build_sampling_plan(
    token_counts: DataFrame, config: MixtureConfig, budget: int | None
) -> DataFrame:
    """Compute each leaf's `whole_epochs`, partial-epoch budget (`wanted`) and bucket `shift`."""
    leaf_stats = (
        token_counts.groupBy("leaf")
        .agg(F.sum("n_tokens"), count("*"))
        .take(MAX_LEAVES + 1)
    )
    if len(leaf_stats) > MAX_LEAVES:
        raise ValueError(
            f"Over {MAX_LEAVES} pairs of language and source: group the sources."
        )
    available_tokens = {
        tuple(json.loads(leaf)): n_tokens for leaf, n_tokens, _ in leaf_stats
    }
    allocations = allocate_token_budget(
        sum(available_tokens.values()) if budget is None else budget,
        available_tokens,
        config,
    )
    plan_rows = (
        (leaf, *divmod(allocation, n_tokens), 63 - n_docs.bit_length() // 2)
        for (leaf, n_tokens, n_docs), allocation in zip(
            leaf_stats, allocations.values()
        )
    )
    schema = "leaf string, whole_epochs bigint, wanted bigint, shift int"
    return literal_table(token_counts.sparkSession, plan_rows, schema)


def _compute_sampling_cutoffs(docs_with_plan: DataFrame, seed: int) -> DataFrame:
    """Return the largest sampling hash included in each leaf's partial epoch.

    A leaf's n hashes are split into about √n range buckets. Cumulative sums run across buckets,
    then within the bucket that exhausts the budget, so no task has to sort an entire leaf.
    """
    candidates = (
        docs_with_plan.filter("wanted > 0")
        .select("*", _sampling_hash(seed, "whole_epochs"))
        .withColumn("bucket", expr("shiftright(draw, shift)"))
    )
    boundary_buckets = broadcast(_find_budget_boundary(candidates, "bucket"))
    boundary_candidates = candidates.drop("wanted").join(
        boundary_buckets, ["leaf", "bucket"]
    )
    return _find_budget_boundary(boundary_candidates, "draw").selectExpr(
        "leaf", "draw AS cut_off"
    )


def _find_budget_boundary(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value that exhausts each leaf's budget, and the tokens `wanted` from it."""
    token_totals = candidates.groupBy("leaf", "wanted", order_col).agg(
        F.sum("n_tokens").alias("held")
    )
    preceding_tokens = F.sum("held").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("held")
    remaining_budgets = token_totals.withColumn(
        "wanted", col("wanted") - preceding_tokens
    )
    return remaining_budgets.filter("wanted BETWEEN 1 AND held").drop("held")
