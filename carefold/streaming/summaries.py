"""Streaming aggregations that stay exact with arbitrarily late data.

A watermark would bound the state but drop late rows. Instead, each summary is stored as a table of
mergeable aggregates, so results do not depend on arrival order or batch boundaries.
`read_summary` can read that table at any time, including while its stream is running.
"""

import os
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, timestamp_micros, unix_micros

from carefold.functions.dates import HOUR, SECOND, floor_div, micros_between, utc_day
from carefold.jobs.runner import Output, claim_output_folder, read_job_metadata
from carefold.operators.intervals import merge_spans
from carefold.sources.database import Database, Source
from carefold.sources.extracts import FEED
from carefold.sources.locations import Location
from carefold.streaming.runner import Pace, consume, consume_first_arrivals, read_stream
from carefold.streaming.tables import SummaryTable


def _merge_traffic(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sent_day", "cible").agg(
        expr("sum(n_requests) AS n_requests"),
        expr("sum(n_late) AS n_late"),
        expr("max(max_delay_seconds) AS max_delay_seconds"),
    )


def _merge_lab_status(rows: DataFrame) -> DataFrame:
    merged_df = rows.groupBy("patient_id").agg(
        expr("sum(n_results) AS n_results"),
        expr("min(first_date) AS first_date"),
        expr("max(struct(last_date, last_result_id, last_analyse_code)) AS latest"),
    )
    return merged_df.select("patient_id", "n_results", "first_date", "latest.*")


def _merge_bursts(rows: DataFrame, pause_micros: int) -> DataFrame:
    bounds = ("burst_start", "burst_end")
    intervals = rows.withColumns({column: unix_micros(column) for column in bounds})
    bursts = merge_spans(
        intervals, "thread_id", *bounds, pause_micros, ["n_messages", "n_from_patients"]
    )
    return bursts.withColumns({column: timestamp_micros(column) for column in bounds})


# Maps each job name to its summary table's schema and merge function.
_SUMMARIES = {
    "stream_feed_traffic": (
        "sent_day date, cible string, n_requests bigint, n_late bigint, max_delay_seconds bigint",
        _merge_traffic,
    ),
    "stream_patient_lab_status": (
        "patient_id bigint, n_results bigint, first_date date, last_date date,"
        " last_result_id bigint, last_analyse_code string",
        _merge_lab_status,
    ),
    "stream_message_bursts": (
        "thread_id bigint, burst_start timestamp, burst_end timestamp, n_messages bigint,"
        " n_from_patients bigint",
        _merge_bursts,
    ),
}


def read_summary(spark: SparkSession, output: str | os.PathLike) -> DataFrame:
    """Read the summary table in `output` as of its last completed batch."""
    return _open_summary_table(Location(spark, os.fspath(output))).read()


def _open_summary_table(folder: Location) -> SummaryTable:
    metadata = read_job_metadata(folder)
    schema, merge_fn = _SUMMARIES[metadata["job"]]
    return SummaryTable(
        folder, schema, partial(merge_fn, **metadata.get("merging", {}))
    )


def _maintain_summary(
    folder: Location,
    consume_fn: Callable,
    stream: DataFrame,
    pace: Pace,
    *summary_cols: Column | str
) -> DataFrame:
    """Upsert each batch's `summary_cols` into the table in `folder` and return the result."""
    table = _open_summary_table(folder)
    consume_fn(
        stream,
        folder,
        pace,
        lambda rows, batch_id, _: table.upsert(batch_id, rows.select(*summary_cols)),
    )
    return table.fold()


def stream_feed_traffic(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate request count, late count (over 1 hour) and max delay by send day and target table."""
    db = Database.open(spark, source)
    folder = claim_output_folder(db, output, "stream_feed_traffic")
    requests = read_stream(db, FEED, pace).select("id", "cible", "emis_le", "recu_le")
    delay_micros = micros_between("emis_le", "recu_le")
    summary_cols = (
        utc_day("emis_le").alias("sent_day"),
        "cible",
        expr("1L AS n_requests"),
        (delay_micros > HOUR).cast("bigint").alias("n_late"),
        floor_div(delay_micros, SECOND).alias("max_delay_seconds"),
    )
    return _maintain_summary(
        folder, consume_first_arrivals, requests, pace, *summary_cols
    )


def stream_patient_lab_status(
    spark: SparkSession, source: Source, output: Output = None, pace: Pace = Pace()
) -> DataFrame:
    """Count each patient's dated results and track the latest by result date, not arrival time."""
    db = Database.open(spark, source)
    folder = claim_output_folder(db, output, "stream_patient_lab_status")
    results = (
        read_stream(db, "analyse_resultat", pace)
        .select("id", "patient_id", "date_resultat", "type_analyse_code")
        .dropna(subset=["patient_id", "date_resultat"])
    )
    summary_exprs = (
        "patient_id",
        "1L AS n_results",
        "date_resultat AS first_date",
        "date_resultat AS last_date",
        "id AS last_result_id",
        "type_analyse_code AS last_analyse_code",
    )
    return _maintain_summary(
        folder, consume_first_arrivals, results, pace, *map(expr, summary_exprs)
    )


def stream_message_bursts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = Pace(),
    pause: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each thread's messages into bursts with no gap longer than `pause`.

    A late message that bridges the gap between two bursts merges them.
    """
    db = Database.open(spark, source)
    merge_options = {"pause_micros": pause // timedelta(microseconds=1)}
    folder = claim_output_folder(
        db, output, "stream_message_bursts", merging=merge_options
    )
    messages = read_stream(db, "message", pace).dropna(
        subset=["thread_id", "created_at"]
    )
    summaries = messages.selectExpr(
        "thread_id",
        "created_at AS burst_start",
        "created_at AS burst_end",
        "1L AS n_messages",
        "bigint(sender_role <=> 'patient') AS n_from_patients",
    )
    return _maintain_summary(folder, consume, summaries, pace, "*")
