"""Incrementally update the model from overlapping feed deliveries, such as daily dumps."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carefold.functions.dates import utc
from carefold.jobs.appending import get_inserted_location
from carefold.jobs.deletes import apply_delete_feed
from carefold.jobs.inserts import apply_insert_feed
from carefold.jobs.runner import Output, fingerprint, run_once
from carefold.jobs.transactions import replace_feed, mark_requests_processed
from carefold.model import CODE_LISTS, TABLES, VALUE_SET
from carefold.operators.frames import count_rows, union_all
from carefold.sources.database import Database, Source
from carefold.sources.extracts import FEED, SCHEMAS
from carefold.sources.locations import Location


def apply_delivery(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    delivery: DataFrame | str | os.PathLike = "",
    last_report: DataFrame | None = None,
) -> DataFrame:
    """Apply a delivery's unprocessed requests, and count each table's changes.

    `source` is the previous run's output, or the extracts. `delivery` is a DataFrame or a table
    path, and defaults to the source's current feed. Inserts run first, via `apply_insert_feed`
    with output under `inserts/`, followed by deletes. Requests that had no effect aren't retried.
    Processed request ids and tables share one commit marker, so they are committed atomically.

    `last_report` is the report returned by the run that wrote `source`. If provided, row counts
    are updated incrementally instead of being recomputed.
    """
    db = Database.open(spark, source)
    # Identify a folder by its path, so an interrupted run resumes even if new files have arrived.
    delivery_id = (
        fingerprint(delivery.select("id"))
        if isinstance(delivery, DataFrame)
        else str(delivery)
    )
    if not isinstance(delivery, DataFrame):
        delivery = (
            Location(spark, delivery_id).read(SCHEMAS[FEED])
            if delivery_id
            else db.feed()
        )

    def execute(folder: Location) -> Database:
        requests_folder = folder / "requests"
        inserts_folder = folder / "inserts"
        requests_folder.publish(db.unhandled(delivery).distinct())
        before = replace_feed(db, requests_folder)
        apply_insert_feed(spark, before, inserts_folder.path)
        delete_effects = apply_delete_feed(
            spark, inserts_folder.path, (folder / "deletes").path
        )
        after = Database.open(spark, (folder / "deletes").path)
        (folder / "report").publish(
            _build_change_report(
                before.feed(), inserts_folder, delete_effects, after, last_report
            )
        )
        return mark_requests_processed(
            db, after, requests_folder.read("id bigint"), folder
        )

    return (
        run_once(db, output, "apply_delivery", execute, delivery=delivery_id) / "report"
    ).read()


def apply_feed_increments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    first_until: datetime = utc(2024, 5, 1),
) -> DataFrame:
    """Apply the feed in two runs: requests received before `first_until`, then the full feed."""
    db = Database.open(spark, source)
    deliveries = {1: db.feed().filter(col("recu_le") < first_until), 2: db.feed()}

    def execute(folder: Location) -> Database:
        current_db, report, reports = db, None, []
        for run_no, delivery in deliveries.items():
            path = (folder / f"run-{run_no}").path
            report = apply_delivery(
                spark, current_db, path, delivery, last_report=report
            )
            reports.append(report.selectExpr(f"{run_no} AS run_no", "*"))
            current_db = Database.open(spark, path)
        (folder / "report").publish(union_all(reports))
        return current_db

    folder = run_once(
        db, output, "apply_feed_increments", execute, first_until=first_until
    )
    return (folder / "report").read()


def _build_change_report(
    requests: DataFrame,
    inserts_folder: Location,
    delete_effects: DataFrame,
    after: Database,
    last_report: DataFrame | None,
) -> DataFrame:
    """Count a run's changes from its outputs, scanning the tables only if `last_report` is None."""

    def get_frames_to_count(name: str) -> dict[str, DataFrame]:
        table = TABLES[name]
        inserted_location = get_inserted_location(inserts_folder, name)
        frames = {
            "n_inserted": (
                inserted_location.read(table.schema)
                if inserted_location.exists()
                else after.spark.range(0)
            )
        }
        if last_report is None:
            frames["n_rows"] = after.without_copies(
                name, after.stored(name).select(*table.locator)
            )
        return frames

    table_names = [name for name in TABLES if name not in (*CODE_LISTS, VALUE_SET)]
    request_counts = requests.groupBy("cible").count().toDF("table_name", "n_requests")
    delete_counts = (
        delete_effects.filter("effect = 'deleted'").groupBy("table_name").count()
    )
    report = (
        count_rows(
            {name: get_frames_to_count(name) for name in table_names}, "table_name"
        )
        .join(request_counts, "table_name", "left")
        .join(delete_counts.toDF("table_name", "n_deleted"), "table_name", "left")
        .fillna(0)
    )
    if last_report is not None:
        previous_counts = last_report.selectExpr("table_name", "n_rows AS n_before")
        report = report.join(previous_counts, "table_name")
        report = report.withColumn("n_rows", expr("n_before + n_inserted - n_deleted"))
    return report.select(
        "table_name", "n_requests", "n_inserted", "n_deleted", "n_rows"
    )
