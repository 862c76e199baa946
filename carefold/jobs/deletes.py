"""Routine delete jobs for feed requests, practitioner departures, withdrawn codes and retention.

Each job writes the changed tables to its output and leaves no references to deleted rows. The jobs
are idempotent: rerunning one on its own output deletes nothing more.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carefold.feed.intake import find_rows_to_delete
from carefold.feed.requests import DELETES
from carefold.functions.dates import utc, utc_day
from carefold.integrity.faults import build_row_locator
from carefold.jobs.cascade import read_delete_effects, run_delete
from carefold.jobs.runner import Output
from carefold.model import CODE_LISTS, TABLES, references_to
from carefold.operators.frames import union_all
from carefold.operators.skew import prepare_for_skew_join
from carefold.plans.lookups import code_entries
from carefold.sources.database import Database, Source
from carefold.sources.locations import Location
from carefold.sources.scratch import materialize


def _delete_requested(
    spark: SparkSession, source: Source, output: Output, *names: str
) -> Location:
    db = Database.open(spark, source)
    rows_to_delete = {name: find_rows_to_delete(db, name) for name in names}
    return run_delete(db, output, "delete", rows_to_delete, tables=names)


def _read_with_cleared_flag(folder: Location, name: str) -> DataFrame:
    """Read a table after a delete, with `cleared` true where a foreign key was set to null."""
    cleared = read_delete_effects(folder).filter(f"table_name = '{name}'")
    return (
        Database.open(folder.spark, folder.path)
        .stored(name)
        .join(cleared.selectExpr("row_id AS id", "true AS cleared"), "id", "left")
        .fillna({"cleared": False})
    )


def delete_patients(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply the feed's patient deletes, cascading to their records, and return the effects.

    This isn't full erasure: their messages remain with a null sender, and alert payloads still
    contain surnames.
    """
    return read_delete_effects(_delete_requested(spark, source, output, "patient"))


def delete_practitioners(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply the feed's practitioner deletes, keeping the records they authored or prescribed."""
    return read_delete_effects(
        _delete_requested(spark, source, output, "professionnel")
    )


def delete_facilities(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply the feed's facility deletes, cascading to posts and alerts but not patient records."""
    return read_delete_effects(
        _delete_requested(spark, source, output, "structure")
    ).drop("pos")


def delete_legal_entities(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply the feed's legal entity deletes, and return the facilities, which are all retained."""
    folder = _delete_requested(spark, source, output, "entite_juridique")
    return _read_with_cleared_flag(folder, "structure").drop(
        "type_identifiant_code", "identifiant"
    )


def apply_delete_feed(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply all the feed's delete requests in one run, so that each table is rewritten only once.

    If one request clears a row's foreign key and another deletes the row, the row is deleted.
    """
    return read_delete_effects(_delete_requested(spark, source, output, *DELETES))


def delete_conditions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    codes: Sequence[str] = ("AF-003", "AF-010", "AF-030"),
) -> DataFrame:
    """Delete condition codes, and return the care-team memberships, which are all retained."""
    db = Database.open(spark, source)
    rows_to_delete = db.stored("pathologie").filter(col("code").isin(*codes))
    folder = run_delete(
        db, output, "delete_conditions", {"pathologie": rows_to_delete}, codes=codes
    )
    return _read_with_cleared_flag(folder, "cercle_de_soin")


def delete_expired_records(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoff: datetime = utc(2024, 1, 1),
) -> DataFrame:
    """Delete threads whose last message predates `cutoff` and appointments that ended before it."""
    db = Database.open(spark, source)
    threads = db.stored("message").groupBy(col("thread_id").alias("id"))
    threads = threads.agg(F.max("created_at").alias("last_message_at"))
    expired = {
        "msg_thread": threads.filter(col("last_message_at") < cutoff),
        "rendez_vous": db.stored("rendez_vous").filter(col("date_heure_fin") < cutoff),
    }
    folder = run_delete(db, output, "delete_expired_records", expired, cutoff=cutoff)
    return read_delete_effects(folder).drop("effect")


def delete_participants(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Remove practitioners from appointments and messages dated after their last post ended.

    The appointments and messages are retained. Returns the deleted attendance and recipient rows.
    """
    db = Database.open(spark, source)
    departure_dates = (
        db.stored("situation_exercice")
        .groupBy("professionnel_id")
        .agg(
            expr("IF(bool_and(date_fin IS NOT NULL), max(date_fin), NULL) AS last_day")
        )
    )

    def find_rows_after_departure(
        name: str, practitioner_column: str, timestamp_column: str
    ) -> DataFrame:
        return (
            db.with_owner(name, timestamp_column)
            .withColumnRenamed(practitioner_column, "professionnel_id")
            .join(
                prepare_for_skew_join(departure_dates, "professionnel_id"),
                "professionnel_id",
            )
            .filter(utc_day(timestamp_column) > col("last_day"))
            .selectExpr(*build_row_locator(TABLES[name]), "professionnel_id")
        )

    columns_by_table = {
        "rdv_professionnel": ("professionnel_id", "date_heure_debut"),
        "message_destinataire": ("pro_id", "created_at"),
    }
    stale_rows = materialize(
        union_all(
            find_rows_after_departure(name, *columns)
            for name, columns in columns_by_table.items()
        )
    )
    rows_to_delete = {
        name: stale_rows.filter(f"table_name = '{name}'").withColumnRenamed(
            "row_id", TABLES[name].row_id
        )
        for name in columns_by_table
    }
    run_delete(db, output, "delete_participants", rows_to_delete)
    return stale_rows


def count_code_usage(db: Database) -> DataFrame:
    """Count the stored references to each code in the nine lists, and flag the deletable codes."""
    code_references = union_all(
        db.table(table.name, f"{field.name} AS used").selectExpr(
            f"'{field.parent}' AS liste", "used AS code", "1 AS weight"
        )
        for table, field in references_to(*CODE_LISTS)
    )
    entries = code_entries(db, CODE_LISTS).selectExpr("liste", "code", "0 AS weight")
    return (
        code_references.union(entries)
        .filter("code IS NOT NULL")
        .groupBy("liste", "code")
        .agg(expr("sum(weight) AS n_blocking"), expr("min(weight) = 0 AS is_entered"))
        .filter("is_entered")
        .selectExpr("liste", "code", "n_blocking", "n_blocking = 0 AS deletable")
    )


def delete_codes_restricted(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    selection: Mapping[str, Sequence[str]] | None = None,
    all_unused: bool = False,
) -> DataFrame:
    """Report which codes are deletable, and delete a per-list `selection` or `all_unused` codes.

    Returns the `count_code_usage` result from before the delete. Without either option, nothing is
    deleted. If a selected code is in use, `JobRejectedError` is raised with the referencing rows,
    and no list is written.
    """
    db = Database.open(spark, source)
    usage = materialize(count_code_usage(db))
    selection = selection or {}
    if unknown_lists := selection.keys() - set(CODE_LISTS):
        raise ValueError(f"These are no code lists: {sorted(unknown_lists)}.")
    rows_to_delete = {
        name: usage.filter(f"liste = '{name}'").filter(
            col("code").isin(*selection.get(name, ())) | (col("deletable") & all_unused)
        )
        for name in CODE_LISTS
    }
    run_delete(
        db,
        output,
        "delete_codes",
        rows_to_delete,
        selection=selection,
        all_unused=all_unused,
    )
    return usage
