"""Medical document queries: authorship and cohort filtering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carefold.functions.dates import utc
from carefold.operators.frames import restrict
from carefold.plans.lookups import condition_cohort, with_parent
from carefold.plans.views import enrich_documents
from carefold.sources.database import Database, Source


def cohort_documents(
    spark: SparkSession,
    source: Source,
    cohort: DataFrame | str = "AF-001",
    start: datetime = utc(2024, 1, 1),
    end: datetime = utc(2025, 7, 1),
) -> DataFrame:
    """Return documents created in [start, end) for `cohort` (patient table or condition code)."""
    db = Database.open(spark, source)
    patients = condition_cohort(db, cohort) if isinstance(cohort, str) else cohort
    created_at = col("created_at")
    documents = db.stored("document").filter((created_at >= start) & (created_at < end))
    return enrich_documents(db, restrict(documents, "patient_id", patients)).select(
        "id",
        "patient_id",
        "created_at",
        "type_doc_libelle",
        "titre",
        "uri",
        "auteur_pro_nom",
        "auteur_struct_nom",
    )


def document_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display author and title for each document.

    A practitioner takes precedence over a facility. A missing title falls back to the file name.
    """
    db = Database.open(spark, source)
    full_name = "coalesce(prenom || ' ' || nom, prenom, nom)"
    person_expr = f"struct('professionnel' AS kind, {full_name} AS name)"
    facility_expr = "struct('structure' AS kind, nom AS name)"
    df = db.stored("document").selectExpr(
        "id",
        "auteur_prof_id",
        "auteur_struct_id",
        "coalesce(nullif(titre, ''), substring_index(uri, '/', -1)) AS display_title",
    )
    df = with_parent(
        df, db, "auteur_prof_id", "professionnel", "left", person=person_expr
    )
    df = with_parent(
        df, db, "auteur_struct_id", "structure", "left", facility=facility_expr
    )
    return df.selectExpr(
        "id",
        "coalesce(person.kind, facility.kind, 'inconnu') AS author_kind",
        "coalesce(person, facility).name AS author_name",
        "display_title",
    )
