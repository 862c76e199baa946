"""Probabilistic record linkage: find non-identical patient records that refer to the same person.

Pairs are scored with the Fellegi-Sunter (1969) model, using frequency-based agreement weights.
A common placeholder value, such as a birth date of 1900-01-01, therefore carries little weight,
and the evidence required for a match grows with the table size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carefold.functions.identity import (
    extract_normalized_letters,
    normalize_health_number,
)
from carefold.operators.frames import union_all
from carefold.operators.joins import broadcast_if_small, hint_shuffle_join
from carefold.operators.ordered import group_size, row_number, with_window_measures
from carefold.operators.pairs import pair_with_following_rows
from carefold.operators.skew import join_group_summary
from carefold.sources.database import Database, Source
from carefold.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class FieldMatchProbabilities:
    """A field's m-probabilities: equal, one typo apart (`slip`) or different in a true match."""

    equal: float
    slip: float
    different: float


FIELDS = {
    "ins": FieldMatchProbabilities(equal=0.70, slip=0.02, different=0.28),
    "nom": FieldMatchProbabilities(equal=0.70, slip=0.10, different=0.20),
    "prenom": FieldMatchProbabilities(equal=0.94, slip=0.05, different=0.01),
    "naissance": FieldMatchProbabilities(equal=0.97, slip=0.025, different=0.005),
}

# Blocking rules: two records are compared if they agree on every field of at least one rule.
BLOCKS = (["ins"], ["naissance", "prenom"], ["naissance", "nom"], ["nom", "prenom"])

# Prior on the expected number of true matches per record.
PRIOR_PAIRS_PER_RECORD = 0.05

# For non-matching records, a field is this many times more likely to be one typo apart than equal.
SLIP_NEIGHBOURS = 20

# Maximum block size for pairwise comparison in a single task. Larger blocks are split first.
COMPARED_AT_ONCE = 256


def link_similar_patients(
    spark: SparkSession, source: Source, min_score: float = 0.5
) -> DataFrame:
    """Return pairs of patient records with their match probability in `score`.

    Includes every pair that satisfies a rule in `BLOCKS` and scores at least `min_score`. Four more
    columns give each field's comparison level: equal, slip (one typo apart), different or missing.
    Use `connected_components` to cluster the pairs by person.
    """
    profiles = compute_match_weights(Database.open(spark, source).stored("patient"))
    scored = score_pairs(_candidates(profiles, min_score), profiles)
    return scored.filter(col("score") >= min_score)


def compute_match_weights(patients: DataFrame) -> DataFrame:
    """Return each record's normalised fields, `prior` odds and per-field likelihood ratios."""
    with Scratch(patients.sparkSession) as scratch:
        records, n_records = scratch.keep_and_total(
            patients.select(
                "id",
                normalize_health_number("ins").alias("ins"),
                extract_normalized_letters("nom").alias("nom"),
                extract_normalized_letters("prenom").alias("prenom"),
                expr("string(date_naissance) AS naissance"),
            )
        )
        n_records = max(n_records, 2)
        field_values = records.unpivot([], list(FIELDS), "field", "value").dropna()
        value_counts = scratch.keep(
            field_values.groupBy("field", "value").count().filter("count > 1")
        )
        likelihood_ratios = []
        for field, m_probs in FIELDS.items():
            field_counts = value_counts.filter(f"field = '{field}'").select(
                "value", "count"
            )
            records = records.join(
                field_counts.toDF(field, f"n_{field}"), field, "left"
            )
            # The u-probability: the fraction of other records with this value, assuming at least one.
            u_prob = f"(coalesce(n_{field} - 1, 1) / {n_records - 1})"
            likelihood_ratios += [
                f"{m_probs.equal}D / {u_prob} AS {field}_equal",
                f"{m_probs.slip}D / least({SLIP_NEIGHBOURS} * {u_prob}, 1) AS {field}_slip",
            ]
        prior = f"{PRIOR_PAIRS_PER_RECORD}D / {n_records} AS prior"
        return materialize(records.selectExpr("id", *FIELDS, prior, *likelihood_ratios))


def score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the `score` and field comparisons of each (`first_id`, `second_id`) in `pairs`."""
    for side in ("first", "second"):
        prefixed = profiles.toDF(*(f"{side}_{column}" for column in profiles.columns))
        pairs = pairs.join(hint_shuffle_join(prefixed), f"{side}_id")
    likelihood_ratios = (
        f"CASE {field} WHEN 'equal' THEN first_{field}_equal WHEN 'slip' THEN first_{field}_slip"
        f" WHEN 'different' THEN {m_probs.different}D ELSE 1D END"
        for field, m_probs in FIELDS.items()
    )
    return (
        pairs.selectExpr(
            "*", *(f"{_field_comparison_sql(field)} AS {field}" for field in FIELDS)
        )
        .withColumn("odds", expr(" * ".join(["first_prior", *likelihood_ratios])))
        .selectExpr("first_id", "second_id", "odds / (1 + odds) AS score", *FIELDS)
    )


def _deletion_variants_sql(text: str) -> str:
    """Build SQL that hashes a string and each of its single-character deletions.

    Two strings share a variant if one character was deleted, inserted, substituted or moved.
    """
    variant = f"concat(left({text}, i), substr({text}, i + 2))"
    return f"array_distinct(transform(sequence(0, length({text})), i -> xxhash64({variant})))"


def _candidates(profiles: DataFrame, min_score: float) -> DataFrame:
    """Generate the candidate pairs that may reach `min_score`, without shuffling other pairs.

    Small blocks are compared pairwise in one task. Oversized blocks are split repeatedly on the
    next field. Each record tracks an upper bound on its `odds` with any later record in its block,
    and a block is pruned once none of its records can reach the threshold. This avoids a quadratic
    number of comparisons in blocks created by placeholder values.
    """
    depth = len(FIELDS) - min(map(len, BLOCKS))
    blocks_sql = ", ".join(
        _blocking_sql(i, fields, depth) for i, fields in enumerate(BLOCKS)
    )
    blocks = profiles.selectExpr("id", f"inline(array({blocks_sql}))").filter(
        "part IS NOT NULL"
    )
    pairs = []
    with Scratch(profiles.sparkSession) as scratch:
        for n_remaining in range(depth, 0, -1):
            hot_keys = (
                blocks.groupBy("part").count().filter(f"count > {COMPARED_AT_ONCE}")
            )
            hot_keys = broadcast_if_small(
                *scratch.keep_and_total(hot_keys.select("part"))
            )
            small, large = (
                blocks.join(hot_keys, "part", how) for how in ("left_anti", "left_semi")
            )
            pairs.append(
                materialize(_find_pairs_within_blocks(small, n_remaining, min_score))
            )
            blocks = _split_blocks(scratch.keep(_prune_blocks(large, min_score)))
        members = scratch.keep(
            _prune_blocks(blocks, min_score).withColumnRenamed("id", "item")
        )
        numbered = with_window_measures(
            members, ["part"], ["item"], {"place": row_number(), "size": group_size()}
        ).withColumn("reach", expr("IF(hopeful, size, place)"))
        pairs.append(pair_with_following_rows(numbered, ["part"]).drop("part"))
    return (
        union_all(pairs)
        .selectExpr("earlier AS first_id", "later AS second_id")
        .distinct()
    )


def _blocking_sql(rule_index: int, fields: list[str], depth: int) -> str:
    """Build SQL for a record's blocking key (`part`) and `odds` under one blocking rule.

    `ahead` holds the remaining fields, padded to `depth`. A field's `equal` ratio is null if an
    earlier rule already covers the records that also agree on that field.
    """

    def equal_ratio_sql(field: str) -> str:
        already_covered = any(
            {*rule} <= {*fields, field} for rule in BLOCKS[:rule_index]
        )
        return "double(NULL)" if already_covered else f"{field}_equal"

    remaining_fields = [
        f"struct({field} AS value, {equal_ratio_sql(field)} AS equal, {field}_slip AS slip)"
        for field in FIELDS
        if field not in fields
    ]
    remaining_fields += ["NULL"] * (depth - len(remaining_fields))
    is_complete = " AND ".join(f"{field} IS NOT NULL" for field in fields)
    return f"""struct(
        IF({is_complete}, xxhash64({rule_index}, {", ".join(fields)}), NULL) AS part,
        prior * {" * ".join(f"{field}_equal" for field in fields)} AS odds,
        id AS mark,
        array({", ".join(remaining_fields)}) AS ahead)"""


def _find_pairs_within_blocks(
    parts: DataFrame, n_remaining: int, min_score: float
) -> DataFrame:
    """Return the (`earlier`, `later`) id pairs in small blocks that may reach `min_score`."""

    def max_ratio_sql(index: int) -> str:
        left = f"one.ahead[{index}]"
        right = f"other.ahead[{index}]"
        return f"""CASE WHEN {left}.value = {right}.value THEN {left}.equal
            WHEN levenshtein({left}.value, {right}.value, 2) > 0 THEN greatest({left}.slip, 1D)
            ELSE 1D END"""

    odds = " * ".join(["one.odds", *map(max_ratio_sql, range(n_remaining))])
    # Most blocks have one record, so partial aggregation before the shuffle would only add a sort.
    return (
        parts.repartition("part")
        .groupBy("part")
        .agg(expr("collect_list(struct(id, mark, odds, ahead)) AS records"))
        .filter("size(records) > 1")
        .selectExpr("records", "explode(records) AS one")
        .selectExpr("one", "explode(records) AS other")
        .filter(
            f"one.id < other.id AND one.mark != other.mark AND {_meets_threshold_sql(odds, min_score)}"
        )
        .selectExpr("one.id AS earlier", "other.id AS later")
    )


def _split_blocks(parts: DataFrame) -> DataFrame:
    """Split blocks on the next field into exact-match, one-typo and wildcard sub-blocks.

    Pairs with the same `mark` can be skipped in a sub-block, as their exact-match one covers them.
    """
    mark_sql = "IF(value IS NULL, id, xxhash64(value)) AS mark"
    wildcard = f"array(struct(xxhash64(part) AS part, odds, {mark_sql}))"
    exact = (
        "array(struct(xxhash64(part, value) AS part, odds * equal AS odds, id AS mark))"
    )
    fuzzy = f"""transform({_deletion_variants_sql("value")},
        variant -> struct(xxhash64(part, variant) AS part, odds * slip AS odds, {mark_sql}))"""
    sub_blocks = f"concat({wildcard}, IF(equal IS NULL, array(), {exact}), {fuzzy})"
    return parts.selectExpr("*", "inline(slice(ahead, 1, 1))").selectExpr(
        "id",
        f"inline(IF(value IS NULL, {wildcard}, {sub_blocks}))",
        "slice(ahead, 2, size(ahead)) AS ahead",
    )


def _prune_blocks(parts: DataFrame, min_score: float) -> DataFrame:
    """Keep blocks with a pair to compare and a record that may reach `min_score` (`hopeful`)."""
    max_odds = """aggregate(ahead, odds, (best, field) ->
        best * IF(field.value IS NULL, 1D, greatest(field.equal, field.slip, 1D)))"""
    # Spark's size estimate ignores the rows added by splitting, so it would broadcast `parts`.
    flagged = hint_shuffle_join(
        parts.selectExpr("*", f"{_meets_threshold_sql(max_odds, min_score)} AS hopeful")
    )
    summary = ["min(mark) < max(mark) AND bool_or(hopeful) AS alive"]
    return join_group_summary(flagged, ["part"], summary, ["id"], "alive").drop(
        "alive", "mark"
    )


def _meets_threshold_sql(odds: str, min_score: float) -> str:
    # Allow for floating-point error, as the final score multiplies its factors in a different order.
    return f"{odds} * 1.000001D * {1 - min_score}D >= {min_score}D"


def _field_comparison_sql(field: str) -> str:
    first = f"first_{field}"
    second = f"second_{field}"
    return (
        f"CASE WHEN {first} IS NULL OR {second} IS NULL THEN 'missing'"
        f" WHEN {first} = {second} THEN 'equal'"
        f" WHEN levenshtein({first}, {second}, 2) > 0"
        f" AND arrays_overlap({_deletion_variants_sql(first)}, {_deletion_variants_sql(second)}) THEN 'slip'"
        " ELSE 'different' END"
    )
