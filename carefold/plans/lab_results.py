"""Lab result queries: cohort results, patient history, and laboratory metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carefold.functions.dates import completed_years, utc_day
from carefold.operators import ordered
from carefold.operators.frames import restrict
from carefold.plans.lookups import lookup_by_id, condition_cohort
from carefold.plans.views import enrich_results
from carefold.sources.database import Database, Source

RESULTS = "analyse_resultat"


def cohort_lab_results(
    spark: SparkSession,
    source: Source,
    cohort: DataFrame | str = "AF-003",
    start: date = date(2024, 1, 1),
    end: date = date(2025, 7, 1),
) -> DataFrame:
    """Return results dated in [start, end) for `cohort` (patient table or condition code)."""
    db = Database.open(spark, source)
    patients = condition_cohort(db, cohort) if isinstance(cohort, str) else cohort
    result_date = col("date_resultat")
    results = db.stored(RESULTS).filter((result_date >= start) & (result_date < end))
    results = restrict(
        results.drop("date_prelevement", "fichier_uri"), "patient_id", patients
    )
    return enrich_results(db, db.without_copies(RESULTS, results)).select(
        "id",
        "patient_id",
        "patient_nom",
        "date_resultat",
        "type_analyse_libelle",
        "resume_texte",
        "prescripteur_nom",
        "labo_nom",
    )


def latest_result_per_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest result per patient and analysis type, treating null dates as oldest."""
    result_struct = (
        "struct(id AS result_id, date_resultat, laboratoire_id, resume_texte)"
    )
    return (
        Database.open(spark, source)
        .stored(RESULTS)
        .filter("patient_id IS NOT NULL AND type_analyse_code IS NOT NULL")
        .groupBy("patient_id", "type_analyse_code")
        .agg(expr(f"max_by({result_struct}, struct(date_resultat, id)) AS latest"))
        .select("patient_id", "type_analyse_code", "latest.*")
    )


def latest_result_before_appointment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's latest result before the day of each appointment, if any.

    This as-of join unions visits and results into one timeline per patient and forward-fills the
    latest result, which avoids comparing every visit with all of the patient's results.
    """
    db = Database.open(spark, source)
    visits = db.listed("rdv_patient", ["patient_id"], "date_heure_debut").select(
        "patient_id",
        utc_day("date_heure_debut").alias("day"),
        col("rdv_id").alias("id"),
    )
    results = db.stored(RESULTS).selectExpr(
        "patient_id", "date_resultat AS day", "id", "type_analyse_code"
    )
    deduped_results = db.without_copies(RESULTS, results).selectExpr(
        "patient_id", "day", "id", "struct(id, type_analyse_code, day) AS result"
    )
    history = ordered.with_window_measures(
        visits.unionByName(deduped_results, allowMissingColumns=True).dropna(
            subset=["patient_id", "day"]
        ),
        ["patient_id"],
        ["day", expr("result IS NOT NULL"), "id"],
        {"latest": ordered.last_non_null("result")},
        sized_by=visits.select("patient_id")
        .union(results.select("patient_id"))
        .dropna(),
    )
    return history.filter("result IS NULL").selectExpr(
        "id AS rdv_id",
        "patient_id",
        "latest.id AS result_id",
        "latest.type_analyse_code",
        "latest.day AS date_resultat",
        "datediff(day, latest.day) AS days_before",
    )


def result_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Number results per patient and analysis type, with the days to the previous and next one."""
    db = Database.open(spark, source)
    base_cols = ["id", "patient_id", "type_analyse_code", "date_resultat"]
    results = db.stored(RESULTS).select(*base_cols).dropna()
    series = ordered.with_window_measures(
        db.without_copies(RESULTS, results),
        ["patient_id", "type_analyse_code"],
        ["date_resultat", "id"],
        {
            "seq_no": ordered.row_number(),
            "previous_date": ordered.previous_value("date_resultat"),
            "next_date": ordered.next_value("date_resultat"),
            "first_date": ordered.nth_value("date_resultat", 1),
            "last_date": ordered.last_value("date_resultat"),
            "second_id": ordered.nth_value("id", 2),
        },
        sized_by=results,
    )
    return series.selectExpr(
        *base_cols,
        "int(seq_no) AS seq_no",
        "datediff(date_resultat, previous_date) AS days_since_previous",
        "datediff(next_date, date_resultat) AS days_to_next",
        "first_date",
        "last_date",
        "second_id",
    )


def lab_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles of sample-to-result days per lab.

    Statistics come from a histogram of whole days, so no task holds all of a laboratory's results.
    Sums use exact decimals to avoid catastrophic cancellation in the variance.
    """
    turnaround_expr = "datediff(date_resultat, date_prelevement) AS days"
    histogram = (
        Database.open(spark, source)
        .table(RESULTS, "laboratoire_id", turnaround_expr)
        .filter("days IS NOT NULL")
        .groupBy("laboratoire_id", "days")
        .agg(expr("count(*) AS n"))
    )
    lab_stats = histogram.groupBy("laboratoire_id").agg(
        expr("sum(n) AS n_results"),
        expr("sum(IF(days < 0, n, 0)) AS n_negative"),
        expr("sum(cast(n AS decimal(19)) * days) AS total"),
        expr("sum(cast(n AS decimal(19)) * days * days) AS squares"),
        expr("percentile(days, array(0.5, 0.9), n) AS percentiles"),
    )
    sum_squared_deviations = "double(n_results * squares - total * total) / n_results"
    return lab_stats.selectExpr(
        "laboratoire_id",
        "n_results",
        "n_negative",
        "double(total) / n_results AS mean_days",
        f"sqrt(try_divide({sum_squared_deviations}, n_results - 1)) AS stddev_days",
        "percentiles[0] AS median_days",
        "percentiles[1] AS p90_days",
    )


def results_by_age_band(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate results by month and 10-year age band at the result date. The top band is 90+."""
    db = Database.open(spark, source)
    return (
        db.table(RESULTS, "patient_id", "date_resultat")
        .filter("date_resultat IS NOT NULL")
        .join(
            lookup_by_id(db, "patient", "patient_id", born="date_naissance"),
            "patient_id",
        )
        .withColumn("age", completed_years("born", "date_resultat"))
        .groupBy(
            expr("trunc(date_resultat, 'month') AS month_start"),
            expr("IF(age > 90, 90, age - age % 10) AS age_band"),
        )
        .agg(
            expr("count(*) AS n_results"),
            expr("count(DISTINCT patient_id) AS n_patients"),
            expr("count_if(weekday(date_resultat) >= 5) AS n_weekend"),
        )
    )
