"""Determine which requests to apply: unprocessed requests from fully valid lots."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carefold.feed.requests import ALL_KINDS
from carefold.feed.validation import VALID_CONDITION, validate
from carefold.jobs.runner import Output, run_once
from carefold.operators.joins import broadcast_if_small
from carefold.session import run_in_parallel
from carefold.sources.database import HANDLED, Change, Database, Source
from carefold.sources.extracts import FEED
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch


def feed_transaction_verdicts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate each lot as a transaction: one invalid request rejects the entire lot.

    Requests are written only after all lots are validated. Valid lots go to `committed/`,
    partitioned by target table. Other requests go to `refused/`, with their validation errors and
    the id of their lot's first invalid request. Downstream jobs and streams see only the committed
    requests.
    """
    db = Database.open(spark, source)

    def run_job(folder: Location) -> Database:
        return db.after(classify_transactions(db, folder))

    return (
        run_once(db, output, "feed_transaction_verdicts", run_job) / "report"
    ).read()


def classify_transactions(db: Database, folder: Location) -> Change:
    """Write `report/`, `committed/` and `refused/`, and point the feed at `committed/`."""
    feed = db.feed()
    with Scratch(db.spark) as scratch:
        validated = validate(db, feed.distinct(), ALL_KINDS).selectExpr(
            *feed.columns, "faults"
        )
        requests = scratch.keep(validated)
        lot_summary = requests.groupBy("lot_id").agg(
            expr("count(*) AS n_requests"),
            expr(f"count_if(NOT {VALID_CONDITION}) AS n_invalid"),
            expr(f"min(id) FILTER (WHERE NOT {VALID_CONDITION}) AS first_invalid_id"),
            expr(f"bool_and({VALID_CONDITION}) AS committed"),
        )
        (folder / "report").publish(lot_summary)

        rejected_lots = (
            (folder / "report").read(lot_summary.schema).filter("NOT committed")
        )
        rejected_lots = broadcast_if_small(
            rejected_lots.select("lot_id", "first_invalid_id"), rejected_lots.count()
        )
        committed = requests.join(rejected_lots, "lot_id", "left_anti").selectExpr(
            *feed.columns
        )
        tasks = [
            partial((folder / "committed").publish, committed, partitionBy="cible"),
            partial(
                (folder / "refused").publish, requests.join(rejected_lots, "lot_id")
            ),
        ]
        run_in_parallel(db.spark, tasks)
    return Change(written={FEED: (folder / "committed").path})


def replace_feed(db: Database, requests: Location) -> Database:
    """Return a copy of `db` with the same tables and `requests` as its entire pending feed."""
    return replace(db, written=_get_model_table_paths(db) | {FEED: requests.path})


def mark_requests_processed(
    before: Database, after: Database, ids: DataFrame, folder: Location
) -> Database:
    """Mark `ids` as processed and return the tables of `after` with the feed of `before`."""
    (folder / HANDLED).publish(before.handled().union(ids))
    written = {
        **before.written,
        **_get_model_table_paths(after),
        HANDLED: (folder / HANDLED).path,
    }
    return replace(after, written=written)


def _get_model_table_paths(db: Database) -> dict[str, str]:
    return {
        name: path for name, path in db.written.items() if name not in (FEED, HANDLED)
    }
