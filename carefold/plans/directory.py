"""Directory queries: legal entities, their facilities, and practitioner posts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    greatest,
    last_day,
    least,
    lit,
    trunc,
)

from carefold.operators.frames import restrict
from carefold.operators.ordered import previous_value, row_number, with_window_measures
from carefold.plans.lookups import lookup_by_id
from carefold.plans.views import enrich_posts
from carefold.sources.database import Database, Source


def entity_facilities(
    spark: SparkSession, source: Source, entities: DataFrame | None = None
) -> DataFrame:
    """Join legal entities to their facilities, keeping unmatched rows from both sides.

    If `entities` is given, return only those entities and their facilities.
    """
    db = Database.open(spark, source)
    legal_entities = lookup_by_id(
        db,
        "entite_juridique",
        "entity_id",
        siret="siret",
        raison_sociale="raison_sociale",
    )
    facilities = db.stored("structure").selectExpr(
        "id AS structure_id",
        "nom AS structure_nom",
        "identifiant",
        "entite_juridique_id",
    )
    legal_entities = restrict(legal_entities, "entity_id", entities)
    # Use two joins because Spark can't split skewed partitions in a full outer join.
    join_condition = expr("entity_id = entite_juridique_id")
    unmatched_entities = legal_entities.join(
        facilities.select("entite_juridique_id").distinct(), join_condition, "left_anti"
    )
    joined = facilities.join(
        legal_entities, join_condition, "left" if entities is None else "inner"
    )
    return unmatched_entities.unionByName(joined, allowMissingColumns=True).drop(
        "entite_juridique_id"
    )


def open_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return posts with no end date. A post with a future end date is not considered open."""
    db = Database.open(spark, source)
    return enrich_posts(
        db, db.stored("situation_exercice").filter("date_fin IS NULL")
    ).select(
        "id",
        "professionnel_id",
        "pro_nom",
        "pro_prenom",
        "structure_id",
        "structure_nom",
        "mode_exercice_libelle",
        "date_debut",
    )


def practitioner_post_history(
    spark: SparkSession, source: Source, practitioners: DataFrame | None = None
) -> DataFrame:
    """Number each practitioner's posts by start date, adding the previous facility and gap in days.

    `gap_days` is negative when two posts overlap. Null start dates sort last.
    """
    db = Database.open(spark, source)
    raw_posts = db.stored("situation_exercice")
    base_cols = [
        "id",
        "professionnel_id",
        "structure_id",
        "structure_nom",
        "date_debut",
        "date_fin",
    ]
    posts = enrich_posts(
        db, restrict(raw_posts, "professionnel_id", practitioners)
    ).select(*base_cols)
    history = with_window_measures(
        posts,
        ["professionnel_id"],
        [asc_nulls_last("date_debut"), "id"],
        {
            "seq_no": row_number(),
            "previous_structure_id": previous_value("structure_id"),
            "previous_end": previous_value("date_fin"),
        },
        sized_by=raw_posts,
    )
    return history.selectExpr(
        *base_cols,
        "int(seq_no) AS seq_no",
        "previous_structure_id",
        "datediff(date_debut, previous_end) AS gap_days",
    )


def facility_staff(
    spark: SparkSession, source: Source, facilities: DataFrame | None = None
) -> DataFrame:
    """Return each facility's current and former staff. `last_end` is null for current staff."""
    db = Database.open(spark, source)
    posts = restrict(db.stored("situation_exercice"), "structure_id", facilities)
    return (
        enrich_posts(db, posts)
        .groupBy(
            "structure_id", "professionnel_id", "structure_nom", "pro_nom", "pro_prenom"
        )
        .agg(
            expr("count(*) AS n_posts"),
            expr("min(date_debut) AS first_start"),
            expr("bool_or(date_fin IS NULL) AS is_current"),
            expr("IF(bool_or(date_fin IS NULL), NULL, max(date_fin)) AS last_end"),
        )
    )


def monthly_staffing(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Count posts, practitioners and days in post per facility and month in the given range."""
    clipped_posts = (
        Database.open(spark, source)
        .stored("situation_exercice")
        .filter("structure_id IS NOT NULL AND date_debut IS NOT NULL")
        .withColumn("since", greatest("date_debut", trunc(lit(first_month), "month")))
        .withColumn("until", least("date_fin", last_day(lit(last_month))))
        .filter("since <= until")
    )
    month_starts = expr(
        "explode(sequence(trunc(since, 'month'), until, INTERVAL 1 MONTH))"
    )
    overlap_days = "datediff(least(until, last_day(month_start)), greatest(since, month_start)) + 1"
    return (
        clipped_posts.withColumn("month_start", month_starts)
        .groupBy("structure_id", "month_start")
        .agg(
            expr("count(*) AS n_posts"),
            expr("count(DISTINCT professionnel_id) AS n_practitioners"),
            expr(f"sum({overlap_days}) AS post_days"),
        )
    )
