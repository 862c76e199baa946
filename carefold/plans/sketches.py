"""Approximate aggregations that use small, mergeable sketches to avoid large shuffles."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from carefold.functions.dates import SECOND, floor_div, micros_between
from carefold.plans.agenda import WELL_TIMED
from carefold.sources.database import Database, Source

# 2^13 registers give distinct counts a standard error of about 1.2%.
DISTINCT_COUNT_BITS = 13

# A KLL sketch of this size has a quantile rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_096

# Merge per-task sketches into this many buckets first, so no single task receives them all.
MERGE_LANES = 256
_LANE = f"spark_partition_id() % {MERGE_LANES} AS lane"

# A frequent-items sketch tracking k items has a count error of at most this factor * n_rows / k.
_FREQUENT_ITEMS_ERROR = 2.625

ACTOR_KINDS = ("laboratoire", "prescripteur", "patient")


def approx_patients_per_lab(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each laboratory's distinct patient count, per year and overall, with HyperLogLog.

    The overall count merges the yearly sketches, so the results table is scanned only once.
    """
    return (
        Database.open(spark, source)
        .stored("analyse_resultat")
        .dropna(subset=["laboratoire_id", "patient_id", "date_resultat"])
        .groupBy("laboratoire_id", expr("year(date_resultat) AS year"))
        .agg(hll_sketch_agg("patient_id", DISTINCT_COUNT_BITS).alias("sketch"))
        .selectExpr(
            "laboratoire_id", "explode(array(string(year), 'all')) AS period", "sketch"
        )
        .groupBy("laboratoire_id", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_patients"))
    )


def approx_appointment_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each appointment type, in seconds."""
    quantiles = "kll_sketch_get_quantile_bigint(sketch, array(0.5D, 0.9D, 0.99D))"
    duration = floor_div(micros_between("date_heure_debut", "date_heure_fin"), SECOND)
    return (
        Database.open(spark, source)
        .stored("rendez_vous")
        .filter(WELL_TIMED)
        .select("type_rdv_code", duration.alias("seconds"), expr(_LANE))
        .groupBy("type_rdv_code", "lane")
        .agg(
            expr("count(*) AS n_appointments"),
            expr(f"kll_sketch_agg_bigint(seconds, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .groupBy("type_rdv_code")
        .agg(
            expr("sum(n_appointments) AS n_appointments"),
            expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .withColumn("quantiles", expr(quantiles))
        .selectExpr(
            "type_rdv_code",
            "n_appointments",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def approx_busiest_sources(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find laboratories, prescribers and patients that account for at least `share` of result rows.

    These hot keys cause join skew, so duplicate rows are counted too. A frequent-items sketch finds
    them in one pass. Its error is below `share / 8` of all rows, and the threshold is lowered by
    that amount: every key above `share` is returned, and none below `0.75 * share` is.
    """
    capacity = math.ceil(8 * _FREQUENT_ITEMS_ERROR / share)
    actors = (
        Database.open(spark, source)
        .stored("analyse_resultat")
        .selectExpr(_LANE, *(f"{kind}_id" for kind in ACTOR_KINDS))
    )
    sketches = actors.groupBy("lane").agg(
        expr("count(*) AS n_rows"),
        *(
            expr(f"approx_top_k_accumulate({k}_id, {capacity}) AS {k}")
            for k in ACTOR_KINDS
        ),
    )
    return (
        sketches.unpivot("n_rows", list(ACTOR_KINDS), "kind", "sketch")
        .groupBy("kind")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"
        )
        .filter(f"item IS NOT NULL AND count >= {share * 7 / 8}D * n_rows")
        .selectExpr("kind", "item AS actor_id", "count AS approx_rows")
    )
