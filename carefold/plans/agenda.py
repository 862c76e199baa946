"""Appointment queries: agendas, attendance, double bookings and facility load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, unix_date

from carefold.functions.dates import (
    MINUTE,
    floor_div,
    local_day,
    micros_between,
    utc,
    utc_day,
)
from carefold.operators.frames import restrict, union_all
from carefold.operators.intervals import overlapping_pairs
from carefold.operators.ordered import row_number, running_sum, with_window_measures
from carefold.plans.lookups import lookup_by_id, with_label, with_parent
from carefold.sources.database import Database, Source
from carefold.sources.literals import literal_table

WELL_TIMED = "date_heure_fin > date_heure_debut"
ATTENDEE_KINDS = ("patient", "professionnel")


def _attendees(db: Database, kind: str, *columns: str) -> DataFrame:
    """Return one row per appointment and distinct patient or practitioner."""
    df = db.listed(f"rdv_{kind}", [f"{kind}_id"], *columns)
    return df.selectExpr(
        "rdv_id", f"'{kind}' AS kind", f"{kind}_id AS person_id", *columns
    )


def _with_patient_flag(db: Database) -> DataFrame:
    """Return the appointments, with `has_patient` true if any patient attends."""
    if db.is_unchanged("rendez_vous", "rdv_patient"):
        return db.extract("rendez_vous").selectExpr(
            "*", "array_max(patient_ids) IS NOT NULL AS has_patient"
        )
    attendance = db.stored("rdv_patient").filter("patient_id IS NOT NULL")
    flags = (
        attendance.selectExpr("rdv_id AS id")
        .distinct()
        .withColumn("has_patient", lit(True))
    )
    return db.stored("rendez_vous").join(flags, "id", "left")


def facility_agenda(
    spark: SparkSession,
    source: Source,
    facilities: DataFrame | None = None,
    start: datetime = utc(2025, 1, 1),
    end: datetime = utc(2025, 7, 1),
    zone: str = "Europe/Paris",
) -> DataFrame:
    """Return the appointments starting in [start, end), numbered per facility and local day."""
    db = Database.open(spark, source)
    appointments = (
        db.stored("rendez_vous")
        .filter((col("date_heure_debut") >= start) & (col("date_heure_debut") < end))
        .withColumn("local_day", local_day("date_heure_debut", zone))
    )
    df = restrict(appointments, "structure_id", facilities)
    df = with_label(df, db, "type_rdv_code", "tre_type_rdv", "type_rdv_libelle")
    df = with_window_measures(
        df.drop("objet"),
        ["structure_id", "local_day"],
        ["date_heure_debut", "id"],
        {"slot_no": row_number()},
        sized_by=appointments,
    )
    df = with_parent(df, db, "structure_id", "structure", "inner", structure_nom="nom")
    return df.selectExpr(
        "id",
        "structure_id",
        "structure_nom",
        "type_rdv_libelle",
        "date_heure_debut",
        "date_heure_fin",
        "lieu",
        "local_day",
        "int(slot_no) AS slot_no",
    )


def appointment_participants(
    spark: SparkSession, source: Source, appointments: DataFrame | None = None
) -> DataFrame:
    """Return the patients and practitioners attending each appointment, with their names."""
    db = Database.open(spark, source)
    return union_all(
        restrict(_attendees(db, kind, "date_heure_debut"), "rdv_id", appointments)
        .join(
            lookup_by_id(db, kind, "person_id", nom="nom", prenom="prenom"), "person_id"
        )
        .select("rdv_id", "kind", "person_id", "nom", "prenom", "date_heure_debut")
        for kind in ATTENDEE_KINDS
    )


def overlapping_appointments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's double-booked appointment pairs, with the overlapping interval."""
    db = Database.open(spark, source)
    bookings = union_all(
        _attendees(db, kind, "date_heure_debut", "date_heure_fin")
        .filter(WELL_TIMED)
        .toDF("id", "kind", "person_id", "starts", "ends")
        for kind in ATTENDEE_KINDS
    )
    return overlapping_pairs(bookings, ["kind", "person_id"]).selectExpr(
        "kind",
        "person_id",
        "least(earlier.id, later.id) AS first_id",
        "greatest(earlier.id, later.id) AS second_id",
        "later.starts AS overlap_start",
        "least(earlier.ends, later.ends) AS overlap_end",
    )


def facility_appointment_load(
    spark: SparkSession, source: Source, min_appointments: int = 10
) -> DataFrame:
    """Summarize appointment counts and durations for facilities with at least `min_appointments`.

    Minutes are rounded up. `typical_minutes` is the geometric mean, which dampens long outliers.
    """
    duration_micros = micros_between("date_heure_debut", "date_heure_fin")
    return (
        _with_patient_flag(Database.open(spark, source))
        .filter(WELL_TIMED)
        .withColumn("minutes", floor_div(duration_micros + (MINUTE - 1), MINUTE))
        .groupBy("structure_id")
        .agg(
            expr("count(*) AS n_appointments"),
            expr("count_if(has_patient IS NOT TRUE) AS n_without_patient"),
            expr("sum(minutes) AS total_minutes"),
            expr("min(minutes) AS min_minutes"),
            expr("max(minutes) AS max_minutes"),
            expr("sum(minutes) / count(*) AS mean_minutes"),
            expr("exp(avg(ln(minutes))) AS typical_minutes"),
        )
        .filter(col("n_appointments") >= min_appointments)
    )


def appointment_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Count appointments and distinct patients by facility, by type, by both, and overall."""
    db = Database.open(spark, source)
    dimensions = ("structure_id", "type_rdv_code")
    appointments = db.stored("rendez_vous").selectExpr(
        *dimensions, "bigint(NULL) AS patient_id"
    )
    df = appointments.union(
        db.listed("rdv_patient", ["patient_id"], *dimensions).select(
            appointments.columns
        )
    )
    level_sql = "array('facility_type', 'facility', 'type', 'all')[int(grouping_id())]"
    totals = df.cube(*dimensions).agg(
        expr(f"{level_sql} AS level"),
        expr("count_if(patient_id IS NULL) AS n_appointments"),
        expr("count(DISTINCT patient_id) AS n_patients"),
    )
    # On empty input, `cube` omits even the grand total row.
    if appointments.isEmpty():
        totals = literal_table(
            spark, [(None, None, "all", 0, 0)], totals.schema.toDDL()
        )
    return totals.select(
        "level", "structure_id", "type_rdv_code", "n_appointments", "n_patients"
    )


def facility_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily appointments per facility, with a running total, 7-day sum and 3-row average.

    The windows run over daily counts, so the date range bounds their size even for a busy facility.
    """
    window = Window.partitionBy("structure_id").orderBy(unix_date("start_day"))
    return (
        Database.open(spark, source)
        .stored("rendez_vous")
        .filter("structure_id IS NOT NULL AND date_heure_debut IS NOT NULL")
        .groupBy("structure_id", utc_day("date_heure_debut").alias("start_day"))
        .agg(expr("count(*) AS n_appointments"))
        .withColumns(
            {
                "running_total": F.sum("n_appointments").over(window),
                "last_7_days": F.sum("n_appointments").over(window.rangeBetween(-6, 0)),
                "mean_last_3": avg("n_appointments").over(window.rowsBetween(-2, 0)),
            }
        )
    )


def facility_peak_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's peak number of concurrent appointments and when it first occurs."""
    events = (
        Database.open(spark, source)
        .stored("rendez_vous")
        .filter(f"structure_id IS NOT NULL AND {WELL_TIMED}")
        .selectExpr(
            "structure_id",
            "stack(2, date_heure_debut, 1, date_heure_fin, -1) AS (at, step)",
        )
    )
    net_changes = events.groupBy("structure_id", "at").agg(
        expr("sum(step) AS change"), expr("count_if(step > 0) AS n_started")
    )
    occupancy = with_window_measures(
        net_changes,
        ["structure_id"],
        ["at"],
        {"running": running_sum("change")},
        sized_by=events,
    )
    return occupancy.groupBy("structure_id").agg(
        expr("sum(n_started) AS n_appointments"),
        expr("max(running) AS peak"),
        expr("min_by(at, struct(-running, at)) AS peak_at"),
    )
