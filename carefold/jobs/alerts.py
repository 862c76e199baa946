"""Generation of lab result alerts for prescribers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carefold.feed.requests import build_alert_payload
from carefold.functions.dates import utc
from carefold.jobs.appending import append_to_table, get_inserted_location
from carefold.jobs.runner import Output, run_once
from carefold.model import ALERT_TYPE, TABLES
from carefold.operators.numbering import number_rows
from carefold.plans.lookups import lookup_by_id
from carefold.sources.database import Database, Source
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch

# Lab result columns needed to build an alert, in addition to the id.
ALERT_INPUTS = ("patient_id", "prescripteur_id", "type_analyse_code")


def build_lab_alerts(db: Database, results_df: DataFrame) -> DataFrame:
    """Build an unread alert, without an id, for each result whose prescriber and patient exist.

    `results_df` must be deduplicated and include the alert's `created_at`.
    """
    return (
        results_df.join(
            lookup_by_id(db, "professionnel", "prescripteur_id"), "prescripteur_id"
        )
        .join(lookup_by_id(db, "patient", "patient_id", nom="nom"), "patient_id")
        .withColumn("payload_json", build_alert_payload("type_analyse_code", "nom"))
        .selectExpr(
            "id AS result_id",
            f"'{ALERT_TYPE}' AS type_code",
            "prescripteur_id AS cible_pro_id",
            "bigint(NULL) AS cible_struct_id",
            "payload_json",
            "created_at",
            "false AS lu",
        )
    )


def raise_lab_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    now: datetime = utc(2026, 1, 1),
) -> DataFrame:
    """Insert an alert for each result's prescriber, timestamped `now`, and return the new alerts.

    The timestamp is passed in rather than read from the clock, so a restart writes the same rows.
    """
    db = Database.open(spark, source)

    def run_job(folder: Location) -> Database:
        results_df = db.table("analyse_resultat", *ALERT_INPUTS)
        alerts_df = build_lab_alerts(db, results_df.withColumn("created_at", lit(now)))
        with Scratch(spark) as scratch:
            alerts_df = number_rows(
                alerts_df, ["result_id"], "id", scratch, db.last_id("alerte")
            )
            new_alerts_df = alerts_df.selectExpr("result_id", *TABLES["alerte"].columns)
            return db.after(*append_to_table(db, folder, "alerte", new_alerts_df))

    return get_inserted_location(
        run_once(db, output, "raise_lab_alerts", run_job, now=now), "alerte"
    ).read()
