import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from carefold.jobs.cascade import delete_rows
from carefold.jobs.inserts import insert_lab_results, insert_practitioners
from carefold.jobs.transactions import feed_transaction_verdicts
from carefold.plans.adhoc import select
from carefold.sources.locations import Location
from carefold.streaming import (
    ingestion,
    ingestion_sql,
    summaries,
    summaries_sql,
    tables,
)
from carefold.streaming.runner import Pace
from tests.awkward import generate_edge_case_extracts
from tests.building import append_extract_file, request, write_extracts
from tests.clinic import CLINIC, MONDAY
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

FILE_BY_FILE = Pace(batch_bytes=1)


@contextmanager
def running(spark, stream, source, output):
    """Run a stream in a thread, yielding its future and a helper that waits for an output path."""

    def wait_for(path):
        deadline = time.monotonic() + 180
        while not (output / path).exists():
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job = pool.submit(stream, spark, source, output, Pace(every="200 milliseconds"))
        try:
            yield job, wait_for
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def lab_request(request_id, lot=1, **overrides):
    defaults = {
        "ins": "000000000000002",
        "type_analyse_code": "FER",
        "date_resultat": "2025-03-09",
    }
    return request(
        request_id, "insert", "analyse_resultat", lot, **defaults | overrides
    )


@pytest.mark.parametrize(
    "job, extract, fatal_write",
    [
        (ingestion.stream_ingest_lab_results, "arrivage", "invalid/batch=1"),
        (ingestion.stream_lab_alerts, "analyse_resultat", "alerts/batch=1"),
        (ingestion.stream_results_into_model, "arrivage", "table/batch=1"),
        (summaries.stream_feed_traffic, "arrivage", "versions/0"),
        (summaries.stream_patient_lab_status, "analyse_resultat", "changes/batch=1"),
        (summaries.stream_message_bursts, "msg_message", "versions/2"),
    ],
)
def test_output_is_unaffected_by_batching_restarts_and_late_files(
    spark, tmp_path, monkeypatch, stop_at, job, extract, fatal_write
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    extracts = generate_edge_case_extracts()
    rows = random.Random(6).sample(extracts[extract], len(extracts[extract]))
    source = write_extracts(tmp_path / "in", {**extracts, extract: rows[60:]}, parts=3)

    with stop_at(fatal_write, after_writing=True):
        job(spark, source, tmp_path / "out", FILE_BY_FILE)
    append_extract_file(source, extract, rows[:60])
    result_df = job(spark, source, tmp_path / "out", FILE_BY_FILE)
    reference_sql = (vars(ingestion_sql) | vars(summaries_sql))[job.__name__.upper()]
    assert_matches_sql(result_df, reference_sql, source)


def test_streamed_results_match_batch_insert_with_unique_ids(spark, awkward, tmp_path):
    ingestion.stream_ingest_lab_results(spark, awkward, tmp_path, FILE_BY_FILE)
    batch_df = insert_lab_results(spark, awkward)
    streamed_df = spark.read.parquet(str(tmp_path / "table")).select(*batch_df.columns)
    assert_same_rows(streamed_df.drop("id"), batch_df.drop("id"))
    assert collect_sorted_rows(streamed_df, "id") == collect_sorted_rows(batch_df, "id")


def test_registration_keeps_lowest_request_id_within_batch(spark, awkward):
    streamed_df = ingestion.stream_register_practitioners(spark, awkward)
    assert_same_rows(
        streamed_df, insert_practitioners(spark, awkward).select(*streamed_df.columns)
    )


def test_registration_deduplicates_by_rpps_keeping_first_arrival(
    spark, tmp_path, stop_at
):
    def make_request(number, rpps, diploma="DOC"):
        fields = {"nom": f"Request {number}", "prenom": "A", "profession_code": "GEN"}
        return request(
            number, "insert", "professionnel", rpps=rpps, diplome_code=diploma, **fields
        )

    feed = [
        make_request(7, "x"),
        make_request(8, "y", "unknown"),
        make_request(9, "00000000001"),
    ]
    source = write_extracts(tmp_path / "in", {**CLINIC, "arrivage": feed})
    with stop_at("table/batch=0", after_writing=True):
        ingestion.stream_register_practitioners(spark, source, tmp_path / "out")
    append_extract_file(
        source, "arrivage", [*feed, make_request(1, "x"), make_request(10, "y")]
    )
    inserted_df = ingestion.stream_register_practitioners(
        spark, source, tmp_path / "out"
    )

    assert collect_sorted_rows(inserted_df, "rpps", "nom") == [
        ("x", "Request 7"),
        ("y", "Request 10"),
    ]
    table_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/table")), "id", "nom"
    )
    assert table_rows == [
        (1, "Arnavel"),
        (2, "Brossec"),
        (3, "Request 7"),
        (4, "Request 10"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/invalid")), "request_id"
    ) == [(8,)]


def test_late_message_merges_two_bursts(spark, tmp_path):
    def make_message(message_id, minute):
        return {
            "id": message_id,
            "thread_id": 1,
            "created_at": MONDAY + timedelta(minutes=minute),
        }

    def compute_burst_sizes():
        bursts_df = summaries.stream_message_bursts(
            spark, tmp_path / "in", tmp_path / "out"
        )
        return collect_sorted_rows(bursts_df, "n_messages")

    append_extract_file(
        tmp_path / "in", "msg_message", [make_message(1, 0), make_message(2, 60)]
    )
    assert compute_burst_sizes() == [(1,), (1,)]
    append_extract_file(tmp_path / "in", "msg_message", [make_message(3, 30)])
    assert compute_burst_sizes() == compute_burst_sizes() == [(3,)]


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    source = write_extracts(tmp_path / "in", CLINIC)
    alerts_dir = tmp_path / "out" / "alerts"

    with running(spark, ingestion.stream_lab_alerts, source, tmp_path / "out") as (
        job,
        wait_for,
    ):
        wait_for("alerts/batch=0")
        append_extract_file(
            source, "analyse_resultat", [*CLINIC["analyse_resultat"], (2, 2, 2)]
        )
        wait_for("alerts/batch=1")
    assert collect_sorted_rows(
        select(spark, tmp_path / "out", "SELECT id FROM alerte")
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(job.result(), "result_id", "cible_pro_id") == [
        (1, 1),
        (2, 2),
    ]
    first, second = collect_sorted_rows(
        spark.read.parquet(str(alerts_dir)), "result_id", "created_at"
    )
    assert first[1] < second[1]


def test_lab_status_has_one_row_per_patient_and_keeps_latest_result(spark, tmp_path):
    def make_result(result_id, year):
        return {"id": result_id, "patient_id": 1, "date_resultat": date(year, 1, 1)}

    append_extract_file(tmp_path / "in", "analyse_resultat", [make_result(1, 2025)])
    summaries.stream_patient_lab_status(spark, tmp_path / "in", tmp_path / "out")
    append_extract_file(
        tmp_path / "in",
        "analyse_resultat",
        [make_result(1, 2025), make_result(2, 2020)],
    )
    summaries.stream_patient_lab_status(spark, tmp_path / "in", tmp_path / "out")
    status_df = spark.read.parquet(str(tmp_path / "out/versions/1"))
    assert collect_sorted_rows(status_df) == [
        (1, 2, date(2020, 1, 1), date(2025, 1, 1), 1, None)
    ]


def test_summary_is_up_to_date_after_each_micro_batch(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    append_extract_file(
        source, "analyse_resultat", [(1, 1, None, None, "A", None, date(2020, 1, 1))]
    )
    with running(spark, summaries.stream_patient_lab_status, source, output) as (
        _,
        wait_for,
    ):
        wait_for("versions/0")
        append_extract_file(
            source,
            "analyse_resultat",
            [(2, 1, None, None, "B", None, date(2025, 1, 1))],
        )
        wait_for("changes/batch=1")
        status_rows = collect_sorted_rows(summaries.read_summary(spark, output))
        assert status_rows == [(1, 2, date(2020, 1, 1), date(2025, 1, 1), 2, "B")]


def test_superseded_files_are_removed_on_next_compaction(spark, tmp_path):
    def sum_ids(df):
        return df.selectExpr("sum(id) AS id")

    table = tables.SummaryTable(Location(spark, str(tmp_path)), "id bigint", sum_ids)
    for batch_id in range(4):
        table.upsert(batch_id, spark.range(2))
        assert collect_sorted_rows(table.fold()) == [(batch_id + 1,)]
    assert sorted(path.name for path in tmp_path.glob("*/*")) == ["2", "3", "batch=3"]


def test_rejected_lots_are_skipped_and_state_store_excludes_request_body(
    spark, tmp_path
):
    feed = [
        lab_request(1),
        lab_request(2, lot=2),
        lab_request(3, lot=2, date_resultat="never"),
    ]
    source = write_extracts(tmp_path / "in", {**CLINIC, "arrivage": feed})
    feed_transaction_verdicts(spark, source, tmp_path / "judged")
    outcomes_df = ingestion.stream_ingest_lab_results(
        spark, tmp_path / "judged", tmp_path / "out"
    )
    assert collect_sorted_rows(outcomes_df) == [(1, "inserted", 1)]
    state_df = spark.read.format("statestore").load(str(tmp_path / "out/_checkpoint"))
    assert (
        state_df.select("key.*").columns == ["request_id"]
        and "corps" not in state_df.schema.json()
    )


def test_streamed_rows_are_visible_to_sql_jobs_and_downstream_streams(spark, tmp_path):
    feed = [lab_request(1, rpps="00000000002")]
    source = write_extracts(tmp_path / "in", {**CLINIC, "arrivage": feed})
    output = tmp_path / "out"
    with running(spark, ingestion.stream_results_into_model, source, output) as (
        _,
        wait_for,
    ):
        wait_for("_checkpoint/commits/0")
        assert collect_sorted_rows(
            spark.table("v_analyse_resultat"), "patient_nom"
        ) == [("Calvière",), ("Dormac",)]
        assert collect_sorted_rows(
            select(spark, output, "SELECT id, cible_pro_id FROM alerte")
        ) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(
        summaries.stream_patient_lab_status(spark, output), "patient_id"
    ) == [(1,), (2,)]

    delete_rows(spark, output, {"patient": spark.range(2)}, tmp_path / "later")
    remaining_df = summaries.stream_patient_lab_status(spark, tmp_path / "later")
    assert collect_sorted_rows(remaining_df, "patient_id", "n_results") == [(2, 1)]
