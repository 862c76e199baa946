"""Care team queries: memberships, condition cohorts, coverage periods and caseloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag

from carefold.operators.frames import restrict
from carefold.operators.intervals import join_days_to_periods, merge_spans
from carefold.operators.ordered import row_number, with_window_measures
from carefold.operators.skew import join_group_summary, salted_join
from carefold.plans.lookups import lookup_by_id, with_label, with_parent
from carefold.sources.database import Database, Source

# Sentinel end day for open-ended memberships, larger than any valid epoch day.
_NEVER = 2**40


def patient_care_team(
    spark: SparkSession, source: Source, patients: DataFrame | None = None
) -> DataFrame:
    """Return each patient's past and current care team members, with the role and condition."""
    db = Database.open(spark, source)
    condition_columns = {"pathologie_code": "code", "pathologie_libelle": "libelle"}
    df = restrict(db.stored("cercle_de_soin"), "patient_id", patients)
    df = with_parent(df, db, "patient_id", "patient", "inner")
    df = with_parent(
        df,
        db,
        "professionnel_id",
        "professionnel",
        "inner",
        pro_nom="nom",
        pro_prenom="prenom",
    )
    df = with_label(df, db, "role_code", "tre_role_cercle", "role_libelle")
    return with_parent(
        df, db, "pathologie_id", "pathologie", "left", **condition_columns
    ).select(
        "id",
        "patient_id",
        "professionnel_id",
        "pro_nom",
        "pro_prenom",
        "role_libelle",
        *condition_columns,
        "date_debut",
        "date_fin",
    )


def practitioner_caseload(
    spark: SparkSession, source: Source, practitioners: DataFrame | None = None
) -> DataFrame:
    """Return each practitioner's past and current patients, with the roles held for each."""
    db = Database.open(spark, source)
    pairs = (
        restrict(db.stored("cercle_de_soin"), "professionnel_id", practitioners)
        .groupBy("professionnel_id", "patient_id")
        .agg(
            expr("count(*) AS n_memberships"),
            expr("array_join(sort_array(collect_set(role_code)), ',') AS roles"),
            expr("bool_or(date_fin IS NULL) AS is_open"),
        )
    )
    name_columns = {"patient_nom": "nom", "patient_prenom": "prenom"}
    return (
        pairs.join(
            lookup_by_id(db, "professionnel", "professionnel_id"), "professionnel_id"
        )
        .join(lookup_by_id(db, "patient", "patient_id", **name_columns), "patient_id")
        .select(
            "professionnel_id",
            "patient_id",
            *name_columns,
            "n_memberships",
            "roles",
            "is_open",
        )
    )


def condition_cohorts(
    spark: SparkSession, source: Source, codes: DataFrame | None = None
) -> DataFrame:
    """Return the patient cohort for each condition code, combining conditions that share a code."""
    db = Database.open(spark, source)
    conditions = lookup_by_id(db, "pathologie", "pathologie_id", code="code").filter(
        "code IS NOT NULL"
    )
    return (
        db.stored("cercle_de_soin")
        .join(restrict(conditions, "code", codes), "pathologie_id")
        .groupBy("code", "patient_id")
        .agg(
            expr("min(date_debut) AS followed_since"),
            expr("bool_or(date_fin IS NULL) AS is_open"),
        )
        .join(
            lookup_by_id(db, "patient", "patient_id", nom="nom", prenom="prenom"),
            "patient_id",
        )
        .select("code", "patient_id", "nom", "prenom", "followed_since", "is_open")
    )


def patients_without_care_team(spark: SparkSession, source: Source) -> DataFrame:
    """Return patients with lab results but no current care team, and whether they ever had one."""
    db = Database.open(spark, source)
    tested_patient_ids = (
        db.stored("analyse_resultat").selectExpr("patient_id AS id").distinct()
    )
    care_status = (
        db.stored("cercle_de_soin")
        .groupBy(expr("patient_id AS id"))
        .agg(expr("bool_or(date_fin IS NULL) AS is_followed"))
    )
    return (
        restrict(db.stored("patient"), "id", tested_patient_ids)
        .join(care_status, "id", "left")
        .filter("is_followed IS NOT TRUE")
        .selectExpr("id", "nom", "prenom", "is_followed IS NOT NULL AS ever_followed")
    )


def care_team_at_result(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient's care team as of each lab result date, flagging the prescriber."""
    db = Database.open(spark, source)
    results = db.table(
        "analyse_resultat", "patient_id", "date_resultat", "prescripteur_id"
    )
    return join_days_to_periods(
        results.withColumnRenamed("id", "result_id"),
        db.stored("cercle_de_soin").withColumnRenamed("id", "membership_id"),
        key="patient_id",
        day="date_resultat",
        start="date_debut",
        end="date_fin",
    ).selectExpr(
        "result_id",
        "membership_id",
        "patient_id",
        "date_resultat",
        "professionnel_id",
        "role_code",
        "(professionnel_id = prescripteur_id) IS TRUE AS is_prescriber",
    )


def care_coverage_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's continuous periods of care, with the gap in days before each."""
    memberships = (
        Database.open(spark, source)
        .stored("cercle_de_soin")
        .selectExpr(
            "patient_id",
            "bigint(unix_date(date_debut)) AS first_day",
            f"coalesce(unix_date(date_fin), {_NEVER}) AS last_day",
            "1 AS n_memberships",
        )
        .filter("patient_id IS NOT NULL AND first_day <= last_day")
    )
    periods = merge_spans(
        memberships,
        "patient_id",
        "first_day",
        "last_day",
        reach=1,
        totals=["n_memberships"],
    )
    # Periods don't overlap, so the date range bounds the size of each patient's window.
    previous_end = lag("last_day").over(
        Window.partitionBy("patient_id").orderBy("first_day")
    )
    return periods.withColumn("previous_end", previous_end).selectExpr(
        "patient_id",
        "date_from_unix_date(first_day) AS period_start",
        f"date_from_unix_date(nullif(last_day, {_NEVER})) AS period_end",
        "n_memberships",
        "int(first_day - previous_end - 1) AS gap_days",
    )


def _caseloads(db: Database) -> DataFrame:
    """Count the current patients of each practitioner with a non-null profession."""
    patient_counts = (
        db.stored("cercle_de_soin")
        .filter("date_fin IS NULL")
        .groupBy("professionnel_id")
        .agg(expr("count(DISTINCT patient_id) AS caseload"))
    )
    return (
        lookup_by_id(
            db, "professionnel", "professionnel_id", profession_code="profession_code"
        )
        .filter("profession_code IS NOT NULL")
        .join(patient_counts, "professionnel_id", "left")
        .fillna({"caseload": 0})
    )


def above_average_caseloads(spark: SparkSession, source: Source) -> DataFrame:
    """Return practitioners whose caseload exceeds the mean for their profession."""
    return (
        join_group_summary(
            _caseloads(Database.open(spark, source)),
            ["profession_code"],
            ["sum(caseload) / count(*) AS profession_mean"],
            spread_by=["professionnel_id"],
        )
        .filter("caseload > profession_mean")
        .select("professionnel_id", "profession_code", "caseload", "profession_mean")
    )


def caseload_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank practitioners by caseload within their profession, using six ranking functions.

    A profession is too large for one window partition. Ranks are derived from its caseload
    histogram, which stays small because k distinct caseloads require about k^2/2 memberships.
    """
    db = Database.open(spark, source)
    caseloads = _caseloads(db)
    profession_window = Window.partitionBy("profession_code")
    rank_window = profession_window.orderBy(desc("caseload"))
    histogram = (
        caseloads.groupBy("profession_code", "caseload")
        .agg(expr("count(*) AS n_tied"))
        .withColumns(
            {
                "n_at_least": F.sum("n_tied").over(rank_window),
                "level_rank": F.row_number().over(rank_window),
                "n": F.sum("n_tied").over(profession_window),
            }
        )
    )
    ranked = with_window_measures(
        salted_join(
            caseloads, histogram, ["profession_code", "caseload"], ["professionnel_id"]
        ),
        ["profession_code"],
        [desc("caseload"), "professionnel_id"],
        {"place": row_number()},
        sized_by=db.stored("professionnel"),
    )
    quartile_flags = [
        f"int(place > {q} * (n div 4) + least({q}, n % 4))" for q in (1, 2, 3)
    ]
    return ranked.selectExpr(
        "professionnel_id",
        "profession_code",
        "caseload",
        "int(place) AS place",
        "int(n_at_least - n_tied + 1) AS tied_rank",
        "level_rank",
        f"1 + {' + '.join(quartile_flags)} AS quartile",
        "(n_at_least - n_tied) / greatest(n - 1, 1) AS relative_rank",
        "n_at_least / n AS share_at_least",
    )
