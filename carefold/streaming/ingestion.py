"""Streaming ingestion of lab results, practitioners and lab result alerts.

Each job's output directory can be opened as a source at any time. It exposes the stored tables
plus the rows from every committed batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from carefold.feed.intake import (
    INVALID_REQUEST_SCHEMA,
    UNMATCHED_LOOKUP_SCHEMA,
    filter_requests_by_kind,
    take_in,
)
from carefold.feed.requests import INSERTS
from carefold.integrity.faults import skip_conflicts
from carefold.jobs.alerts import ALERT_INPUTS, build_lab_alerts
from carefold.jobs.runner import Output, claim_output_folder
from carefold.model import TABLES
from carefold.operators.frames import union_all
from carefold.plans.adhoc import register_all
from carefold.plans.views import enrich_results
from carefold.session import run_in_parallel
from carefold.sources.database import Database, Source
from carefold.sources.extracts import FEED
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch
from carefold.streaming.model import IncrementalModel, make_append_table
from carefold.streaming.runner import Pace, consume_first_arrivals, read_stream
from carefold.streaming.tables import AppendTable

RESULTS = "analyse_resultat"


class FeedIngestion:
    """Streams one table's insert requests from the feed, using the same rules as batch inserts.

    New rows are appended to `table/`, with ids above the existing ones. A table with a unique key
    is seeded with its stored rows as batch -1, since each batch is merged against the full table.
    Other requests are skipped as key conflicts or quarantined in `invalid/` or `unmatched/`.
    """

    def __init__(
        self, db: Database, name: str, folder: Location, **extra_tables: AppendTable
    ):
        self.db = db
        self.folder = folder
        self.kind = INSERTS[name]
        self.table = TABLES[name]
        self.rows = make_append_table(name, folder / "table", "request_id")
        self.invalid = AppendTable(
            folder / "invalid", f"request_id bigint, {INVALID_REQUEST_SCHEMA}"
        )
        self.unmatched = AppendTable(
            folder / "unmatched", f"request_id bigint, {UNMATCHED_LOOKUP_SCHEMA}"
        )
        self.model = IncrementalModel(db, folder, {name: self.rows, **extra_tables})

    def run(self, pace: Pace) -> DataFrame:
        """Consume the feed and return all rows inserted so far, each with its `request_id`."""
        if self.table.natural_keys:
            existing_df = self.db.stored(self.table.name)
            self.rows.append(
                -1, existing_df.selectExpr("bigint(NULL) AS request_id", "*")
            )
        requests = filter_requests_by_kind(read_stream(self.db, FEED, pace), self.kind)
        consume_first_arrivals(
            requests, self.folder, pace, self.apply, key="request_id"
        )
        return self.rows.read("batch >= 0")

    def apply(self, requests: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Process and commit one batch of new requests."""
        self.store(requests, batch_id, scratch)
        self.model.commit(batch_id)

    def store(self, requests: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        """Write a batch's outputs without committing, and return the inserted rows."""
        intake = take_in(self.db, self.kind, requests, scratch)
        order_by = self.kind.row_order
        existing_df = (
            self.rows.read(f"batch < {batch_id}") if self.table.natural_keys else None
        )
        new_df = skip_conflicts(self.table, intake.candidates, order_by, existing_df)
        write_steps = [
            partial(
                self.model.add, batch_id, self.table.name, new_df, order_by, scratch
            ),
            partial(self.invalid.append, batch_id, intake.invalid),
            partial(self.unmatched.append, batch_id, intake.unmatched),
        ]
        return run_in_parallel(self.db.spark, write_steps)[0]


class AlertingIngestion(FeedIngestion):
    """Inserts lab results with their alerts and refreshes the session's views after each batch."""

    def __init__(self, db: Database, folder: Location):
        alerts_table = make_append_table("alerte", folder / "alerts", "result_id")
        super().__init__(db, RESULTS, folder, alerte=alerts_table)

    def apply(self, requests: DataFrame, batch_id: int, scratch: Scratch) -> None:
        sent_times = requests.selectExpr(
            "request_id", "emis_le AS created_at"
        ).distinct()
        results = self.store(requests, batch_id, scratch).join(sent_times, "request_id")
        self.model.add(
            batch_id,
            "alerte",
            build_lab_alerts(self.db, results),
            ["result_id"],
            scratch,
        )
        register_all(
            self.model.commit(batch_id), [RESULTS, "alerte", "v_analyse_resultat"]
        )


def stream_ingest_lab_results(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest lab results from the feed as they arrive, and return each request's outcome."""
    db = Database.open(spark, source)
    job = FeedIngestion(
        db, RESULTS, claim_output_folder(db, output, "stream_ingest_lab_results")
    )
    inserted_df = job.run(pace)
    outcome_dfs = {
        "inserted": inserted_df,
        "invalid": job.invalid.read(),
        "unmatched": job.unmatched.read(),
    }
    outcomes = union_all(
        df.selectExpr("request_id", f"'{outcome}' AS outcome")
        for outcome, df in outcome_dfs.items()
    )
    n_rows = expr("count_if(outcome = 'inserted') AS n_rows")
    return outcomes.groupBy("request_id", "outcome").agg(n_rows)


def stream_register_practitioners(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest new practitioners from the feed and return those inserted so far.

    The first valid request per RPPS number is inserted. Existing practitioners are never updated.
    """
    db = Database.open(spark, source)
    folder = claim_output_folder(db, output, "stream_register_practitioners")
    inserted_df = FeedIngestion(db, "professionnel", folder).run(pace)
    return inserted_df.selectExpr("rpps", "* EXCEPT (id, rpps)")


def stream_lab_alerts(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Create one prescriber alert per incoming lab result, and return the alerts created so far.

    Alerts are appended to `alerts/`, timestamped with the time their result first arrived.
    """
    db = Database.open(spark, source)
    folder = claim_output_folder(db, output, "stream_lab_alerts")
    alerts_table = make_append_table("alerte", folder / "alerts", "result_id")
    model = IncrementalModel(db, folder, {"alerte": alerts_table})

    def write_alerts(results: DataFrame, batch_id: int, scratch: Scratch) -> None:
        alerts = build_lab_alerts(
            db, results.withColumnRenamed("arrived_at", "created_at")
        )
        model.add(batch_id, "alerte", alerts, ["result_id"], scratch)
        model.commit(batch_id)

    results = read_stream(db, RESULTS, pace).select("id", *ALERT_INPUTS)
    results = results.dropna(subset=["patient_id", "prescripteur_id"])
    consume_first_arrivals(results, folder, pace, write_alerts)
    return alerts_table.read().select(
        "result_id", "cible_pro_id", "type_code", "payload_json", "lu"
    )


def stream_results_into_model(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Add the feed's lab results and their alerts to the model, and return per-prescriber metrics.

    Each alert is timestamped with its request's send time. After each batch, the session's tables
    and views include both the existing and the new rows.
    """
    db = Database.open(spark, source)
    folder = claim_output_folder(db, output, "stream_results_into_model")
    job = AlertingIngestion(db, folder)
    register_all(Database.open(spark, folder.path))
    job.run(pace)

    updated_db = Database.open(spark, folder.path)
    grouped_results = enrich_results(updated_db, updated_db.table(RESULTS)).groupBy(
        "prescripteur_id"
    )
    unread_alerts = updated_db.table(
        "alerte", "cible_pro_id AS prescripteur_id", "created_at", "lu"
    ).filter("NOT lu")
    unread_stats = unread_alerts.groupBy("prescripteur_id").agg(
        expr("count(*) AS n_unread"), expr("max(created_at) AS last_unread_at")
    )
    return (
        grouped_results.agg(
            expr("count(*) AS n_results"),
            count_if(col("id") > db.last_id(RESULTS)).alias("n_streamed"),
            expr("max(date_resultat) AS last_result_date"),
        )
        .join(unread_stats, "prescripteur_id", "left")
        .fillna({"n_unread": 0})
    )
