"""Patient search queries and per-patient aggregates from related tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lit,
    lower,
    upper,
    year,
)

from carefold.functions.dates import utc_day, utc_midnight
from carefold.functions.identity import HEALTH_NUMBER_DIGITS, extract_digits, clean_name
from carefold.operators.frames import union_all
from carefold.operators.numbering import number_rows
from carefold.operators.ordered import row_number, with_window_measures
from carefold.plans.lookups import lookup_by_id
from carefold.sources.database import Database, Source
from carefold.sources.scratch import Scratch

LISTED_COLUMNS = ["id", "nom", "prenom", "date_naissance"]

# Pages that end within this many rows use a top-k query instead of a full sort.
SHALLOW_PAGE_ROWS = 10_000


def first_patients(spark: SparkSession, source: Source, size: int = 20) -> DataFrame:
    """Return the default listing: the first `size` patients, ordered by id."""
    patients = Database.open(spark, source).stored("patient")
    return patients.select(*LISTED_COLUMNS).orderBy("id").limit(size)


def preview_patients(spark: SparkSession, source: Source, size: int = 5) -> DataFrame:
    """Return up to `size` arbitrary patients without requiring a full table scan."""
    return (
        Database.open(spark, source)
        .stored("patient")
        .select("id", "nom", "prenom")
        .limit(size)
    )


def patient_page(
    spark: SparkSession, source: Source, skip: int = 100, size: int = 50
) -> DataFrame:
    """Return a page of patients, youngest first, then by surname, with id as the tiebreaker."""
    patients = Database.open(spark, source).stored("patient").select(*LISTED_COLUMNS)
    sort_keys = [desc_nulls_last("date_naissance"), asc_nulls_last("nom"), "id"]
    if skip + size <= SHALLOW_PAGE_ROWS:
        row_num = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
        numbered = (
            patients.orderBy(*sort_keys).limit(skip + size).withColumn("place", row_num)
        )
    else:
        numbered = number_rows(patients, sort_keys, "place", Scratch(spark))
    page = numbered.filter(col("place").between(skip + 1, skip + size))
    return page.select("place", *LISTED_COLUMNS).orderBy("place")


def patient_name_search(
    spark: SparkSession,
    source: Source,
    prefix: str = "Bal",
    fragment: str = "ré",
    born_from: date = date(1940, 1, 1),
    born_to: date = date(2005, 12, 31),
) -> DataFrame:
    """Search patients by name within a birth date range, adding a flag per match condition.

    A patient matches if the surname starts with `prefix` (case-sensitive), either name contains
    `fragment` (case-insensitive), or the surname is hyphenated.
    """
    term = lower(lit(fragment))
    conditions = {
        "has_prefix": col("nom").startswith(prefix),
        "has_fragment": lower("nom").contains(term) | lower("prenom").contains(term),
        "is_compound": col("nom").rlike(r"\p{L}-\p{L}"),
    }
    return (
        Database.open(spark, source)
        .stored("patient")
        .filter(col("date_naissance").between(born_from, born_to))
        .select(*LISTED_COLUMNS)
        .withColumns(
            {name: condition.eqNullSafe(True) for name, condition in conditions.items()}
        )
        .filter(" OR ".join(conditions))
    )


def normalise_patient_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise names and health numbers for matching, and add a masked number for display."""
    patients = Database.open(spark, source).stored("patient")
    return patients.select(
        "id",
        upper(clean_name("nom")).alias("nom_clean"),
        lower(clean_name("prenom")).alias("prenom_clean"),
        extract_digits("ins").alias("ins_digits"),
    ).selectExpr(
        "id",
        "nom_clean",
        "prenom_clean",
        "substring_index(nom_clean, '-', 1) AS first_surname",
        "ins_digits",
        f"length(ins_digits) <=> {HEALTH_NUMBER_DIGITS} AS ins_complete",
        f"lpad(right(ins_digits, 4), {HEALTH_NUMBER_DIGITS}, '*') AS ins_masked",
    )


def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Number each patient's documents, sent messages, appointments and results chronologically."""
    db = Database.open(spark, source)

    def to_events(
        df: DataFrame, kind: str, patient_col: str, time_col: str, code_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{patient_col} AS patient_id",
            f"'{kind}' AS kind",
            "id AS source_id",
            f"{time_col} AS event_at",
            f"{code_col} AS code",
        ).filter("patient_id IS NOT NULL AND event_at IS NOT NULL")

    appointments = db.listed(
        "rdv_patient", ["patient_id"], "date_heure_debut", "type_rdv_code"
    )
    appointments = appointments.withColumnRenamed("rdv_id", "id")
    results = db.stored("analyse_resultat").withColumn(
        "midnight", utc_midnight("date_resultat")
    )
    result_events = to_events(
        results, "resultat", "patient_id", "midnight", "type_analyse_code"
    )
    other_events = [
        to_events(
            db.stored("document"),
            "document",
            "patient_id",
            "created_at",
            "type_document_code",
        ),
        to_events(
            db.stored("message"),
            "message",
            "sender_patient_id",
            "created_at",
            "sender_role",
        ),
        to_events(
            appointments,
            "rendez_vous",
            "patient_id",
            "date_heure_debut",
            "type_rdv_code",
        ),
    ]
    return with_window_measures(
        union_all(
            [*other_events, db.without_copies("analyse_resultat", result_events)]
        ),
        ["patient_id"],
        ["event_at", "kind", "source_id"],
        {"seq_no": row_number()},
        sized_by=union_all([*other_events, result_events]),
    ).withColumn("seq_no", expr("int(seq_no)"))


def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each patient's current team, appointments, documents, results and unread messages.

    Each source is aggregated to one row per patient before joining, which avoids join fan-out and
    lets all joins share the same partitioning.
    """
    db = Database.open(spark, source)
    teams = (
        db.stored("cercle_de_soin")
        .filter("date_fin IS NULL")
        .select("patient_id", "professionnel_id")
        .distinct()
        .join(
            lookup_by_id(db, "professionnel", "professionnel_id", nom="nom"),
            "professionnel_id",
        )
    )
    team_names = (
        "array_join(sort_array(collect_list(struct(professionnel_id, nom))).nom, '; ')"
    )
    unread = db.listed("message_destinataire", ["patient_id", "lu"]).filter("NOT lu")
    sources = [
        (teams, ["count(*) AS team_size", f"{team_names} AS team_names"]),
        (db.listed("rdv_patient", ["patient_id"]), ["count(*) AS n_appointments"]),
        (db.stored("document"), ["count(*) AS n_documents"]),
        (
            db.table("analyse_resultat", "patient_id", "date_resultat"),
            ["count(*) AS n_results", "max(date_resultat) AS last_result_date"],
        ),
        (unread, ["count(*) AS n_unread_messages"]),
    ]
    summary = lookup_by_id(db, "patient", "patient_id")
    for df, aggregates in sources:
        per_patient = df.groupBy("patient_id").agg(*map(expr, aggregates))
        summary = summary.join(per_patient, "patient_id", "left")
    return summary.fillna(0).fillna("")


def _yearly_activity(db: Database) -> DataFrame:
    """Count results and documents per patient and year, omitting years with neither."""
    results = db.table("analyse_resultat", "patient_id", "date_resultat").selectExpr(
        "patient_id", "year(date_resultat) AS activity_year", "true AS is_result"
    )
    documents = db.stored("document").select(
        "patient_id",
        year(utc_day("created_at")).alias("activity_year"),
        lit(False).alias("is_result"),
    )
    return (
        results.unionByName(documents)
        .filter("patient_id IS NOT NULL AND activity_year IS NOT NULL")
        .groupBy("patient_id", "activity_year")
        .agg(
            expr("count_if(is_result) AS n_results"),
            expr("count_if(NOT is_result) AS n_documents"),
        )
    )


def patients_with_results_and_documents(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return patient-years with both results and documents, and the lower of the two counts."""
    return (
        _yearly_activity(Database.open(spark, source))
        .selectExpr(
            "patient_id", "activity_year", "least(n_results, n_documents) AS n_matched"
        )
        .filter("n_matched > 0")
    )


def patients_with_undocumented_results(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return patient-years with more results than documents, and the difference in counts."""
    return (
        _yearly_activity(Database.open(spark, source))
        .filter("n_results > n_documents")
        .selectExpr(
            "patient_id",
            "activity_year",
            "n_results - n_documents AS n_excess",
            "n_documents = 0 AS no_document",
        )
    )
