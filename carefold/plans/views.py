"""Five views that each enrich a base table with human-readable labels and names.

Required parents and codes use inner joins, which drop unmatched rows; optional parents use left
joins. Every lookup has a unique join key, so no view has more rows than its base table.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carefold.plans.lookups import with_label, with_parent
from carefold.sources.database import Database, Source


def enrich_practitioners(db: Database, rows: DataFrame) -> DataFrame:
    rows = with_label(
        rows, db, "profession_code", "tre_profession", "profession_libelle"
    )
    return with_label(rows, db, "diplome_code", "tre_diplome", "diplome_libelle")


def enrich_posts(db: Database, rows: DataFrame) -> DataFrame:
    rows = with_parent(
        rows, db, "professionnel_id", "professionnel", "inner", **_name_columns("pro")
    )
    rows = with_parent(
        rows, db, "structure_id", "structure", "inner", structure_nom="nom"
    )
    return with_label(
        rows, db, "mode_exercice_code", "tre_mode_exercice", "mode_exercice_libelle"
    )


def enrich_appointments(db: Database, rows: DataFrame) -> DataFrame:
    rows = with_parent(
        rows, db, "structure_id", "structure", "left", structure_nom="nom"
    )
    return with_label(rows, db, "type_rdv_code", "tre_type_rdv", "type_rdv_libelle")


def enrich_documents(db: Database, rows: DataFrame) -> DataFrame:
    rows = with_label(
        rows, db, "type_document_code", "tre_type_doc", "type_doc_libelle"
    )
    rows = with_parent(
        rows,
        db,
        "auteur_prof_id",
        "professionnel",
        "left",
        **_name_columns("auteur_pro"),
    )
    return with_parent(
        rows, db, "auteur_struct_id", "structure", "left", auteur_struct_nom="nom"
    )


def enrich_results(db: Database, rows: DataFrame) -> DataFrame:
    prescriber_columns = _name_columns("prescripteur")
    rows = with_label(
        rows, db, "type_analyse_code", "tre_type_analyse", "type_analyse_libelle"
    )
    rows = with_parent(
        rows, db, "patient_id", "patient", "inner", **_name_columns("patient")
    )
    rows = with_parent(
        rows, db, "prescripteur_id", "professionnel", "left", **prescriber_columns
    )
    return with_parent(rows, db, "laboratoire_id", "structure", "left", labo_nom="nom")


def _name_columns(person: str) -> dict[str, str]:
    return {f"{person}_nom": "nom", f"{person}_prenom": "prenom"}


class View(NamedTuple):
    """A view definition: its base table, enrichment function and lookup tables."""

    base: str
    enrich: Callable[[Database, DataFrame], DataFrame]
    parents: Sequence[str]


VIEWS = {
    "v_professionnel": View(
        "professionnel", enrich_practitioners, ["tre_profession", "tre_diplome"]
    ),
    "v_situation_exercice": View(
        "situation_exercice",
        enrich_posts,
        ["professionnel", "structure", "tre_mode_exercice"],
    ),
    "v_rendez_vous": View(
        "rendez_vous", enrich_appointments, ["structure", "tre_type_rdv"]
    ),
    "v_document": View(
        "document", enrich_documents, ["professionnel", "structure", "tre_type_doc"]
    ),
    "v_analyse_resultat": View(
        "analyse_resultat",
        enrich_results,
        ["patient", "professionnel", "structure", "tre_type_analyse"],
    ),
}


def register_view(db: Database, name: str) -> DataFrame:
    """Create or replace the named temporary view and return its DataFrame."""
    view = VIEWS[name].enrich(db, db.table(VIEWS[name].base))
    view.createOrReplaceTempView(name)
    return view


def v_professionnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return practitioners with their profession and diploma labels."""
    return register_view(Database.open(spark, source), "v_professionnel")


def v_situation_exercice(spark: SparkSession, source: Source) -> DataFrame:
    """Return active and ended posts with practitioner name, facility name and practice mode."""
    return register_view(Database.open(spark, source), "v_situation_exercice")


def v_rendez_vous(spark: SparkSession, source: Source) -> DataFrame:
    """Return appointments with their type label and, if available, facility name."""
    return register_view(Database.open(spark, source), "v_rendez_vous")


def v_document(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents with their type label and, if available, author names."""
    return register_view(Database.open(spark, source), "v_document")


def v_analyse_resultat(spark: SparkSession, source: Source) -> DataFrame:
    """Return lab results with their analysis label and patient, prescriber and laboratory names."""
    db = Database.open(spark, source)
    register_view(db, "v_analyse_resultat")
    # The temp view lets SQL prune long text columns. Deduplicating on all columns avoids a sort.
    return enrich_results(
        db, db.without_copies("analyse_resultat", db.stored("analyse_resultat"))
    )
