"""Compare jobs that apply order-dependent changes with a sequential reference model."""

from collections import Counter
from itertools import groupby

from carefold import Database
from carefold.jobs.increments import apply_delivery, apply_feed_increments
from carefold.jobs.inserts import PARENT_TABLES
from carefold.jobs.lots import apply_committed_lots
from carefold.jobs.staged import insert_staged_rows
from carefold.plans.adhoc import select, table_row_counts
from carefold.streaming.summaries import stream_feed_traffic
from tests.awkward import generate_edge_case_extracts
from tests.building import append_extract_file, request, write_extracts
from tests.clinic import CLINIC, MONDAY
from tests.comparison import connect_duckdb, collect_sorted_rows
from tests.one_by_one import ReferenceModel, read_requests


def assert_same_row_counts(spark, output, model):
    expected_counts = {name: len(rows) for name, rows in model.rows.items()}
    assert dict(collect_sorted_rows(table_row_counts(spark, output))) == expected_counts


def test_batches_are_applied_in_submission_order(spark, tmp_path, stop_at):
    def make_facility_insert(name):
        return (
            "insert",
            "structure",
            {"nom": name, "type_identifiant_code": "A", "identifiant": "k"},
        )

    patient_insert = "insert", "patient", {"ins": "k", "nom": "N", "prenom": "P"}
    doc_insert = (
        "insert",
        "document",
        {"ins": "k", "type_document_code": "A", "uri": "u"},
    )
    patient_delete = "delete", "patient", {"ins": "k"}
    changes = [
        doc_insert,
        patient_insert,
        patient_insert,
        doc_insert,
        patient_delete,
        doc_insert,
        patient_delete,
        patient_insert,
        doc_insert,
    ]
    for name in "abcde":
        changes += [
            make_facility_insert(name),
            make_facility_insert("rival"),
            ("delete", "structure", {"structure_nom": name}),
        ]
    changes.append(make_facility_insert("last"))
    extracts = generate_edge_case_extracts()
    # Put most requests in their own batch so that many of them are committed.
    feed = [
        (row[0], row[0] if row[0] % 5 else row[1], *row[2:])
        for row in extracts["arrivage"]
    ]
    feed += [
        request(n, operation, table, **payload)
        for n, (operation, table, payload) in enumerate(changes)
    ]
    source = write_extracts(
        tmp_path / "in", {**extracts, "arrivage": feed[::-1]}, parts=2
    )

    with stop_at("tables/document", after_writing=True):
        apply_committed_lots(spark, source, tmp_path / "out")
    outcomes = collect_sorted_rows(
        apply_committed_lots(spark, source, tmp_path / "out")
    )
    assert [row[2:5] for row in outcomes[:9]] == [
        *[("unmatched", 0, 0), ("applied", 1, 0), ("skipped", 0, 0), ("applied", 1, 0)],
        *[
            ("applied", 1, 1),
            ("unmatched", 0, 0),
            ("unmatched", 0, 0),
            *[("applied", 1, 0)] * 2,
        ],
    ]
    assert collect_sorted_rows(
        spark.table("structure").filter("identifiant = 'k'"), "nom"
    ) == [("last",)]

    model = ReferenceModel(spark, source)
    requests = read_requests(source)
    rejected_batch_ids = {row["lot_id"] for row in requests if not row["valid"]}
    assert outcomes == [
        (row["request_id"], row["lot_id"])
        + (
            ("refused", 0, 0, 0)
            if row["lot_id"] in rejected_batch_ids
            else model.apply(row)
        )
        for row in requests
    ]
    assert_same_row_counts(spark, tmp_path / "out", model)
    null_lab_count = sum(
        not row.get("laboratoire_id") for row in model.rows["analyse_resultat"]
    )
    assert (
        spark.table("analyse_resultat").filter("laboratoire_id IS NULL").count()
        == null_lab_count
    )


def test_incremental_runs_process_only_new_and_late_arriving_requests(spark, awkward):
    report = collect_sorted_rows(apply_feed_increments(spark, awkward))
    first_run_query = "SELECT DISTINCT id FROM arrivage WHERE recu_le < '2024-05-01'"
    first_run_ids = {
        request_id
        for (request_id,) in connect_duckdb(awkward).sql(first_run_query).fetchall()
    }
    model = ReferenceModel(spark, awkward)
    expected = []
    for run_no in (1, 2):
        new_requests = [
            row
            for row in read_requests(awkward)
            if (row["request_id"] in first_run_ids) == (run_no == 1)
        ]
        row_counts = [{name: len(rows) for name, rows in model.rows.items()}]
        for operation in ("insert", "delete"):
            for row in sorted(
                new_requests, key=lambda row: row["cible"] not in PARENT_TABLES
            ):
                if row["valid"] and row["verbe"] == operation:
                    model.apply(row)
            row_counts.append({name: len(rows) for name, rows in model.rows.items()})
        initial, after_inserts, after_deletes = row_counts
        request_counts = Counter(row["cible"] for row in new_requests)
        expected += [
            (
                run_no,
                n,
                request_counts[n],
                after_inserts[n] - initial[n],
                after_inserts[n] - after_deletes[n],
                after_deletes[n],
            )
            for n in sorted(after_deletes)
            if not n.startswith(("tre_", "jdv_"))
        ]
    assert report == expected


def test_redelivery_does_not_duplicate_rows_without_unique_key(spark, tmp_path):
    def make_document_insert(request_id):
        return request(
            request_id,
            "insert",
            "document",
            type_document_code="LETTRE",
            uri=str(request_id),
        )

    source = write_extracts(
        tmp_path / "in", {**CLINIC, "arrivage": [make_document_insert(5)]}
    )
    apply_delivery(spark, source, tmp_path / "monday")
    append_extract_file(
        source, "arrivage", [make_document_insert(5), make_document_insert(2)]
    )
    apply_delivery(spark, tmp_path / "monday", tmp_path / "tuesday")
    inserted_df = select(
        spark, tmp_path / "tuesday", "SELECT id, uri FROM document WHERE id > 1"
    )
    assert collect_sorted_rows(inserted_df) == [(2, "5"), (3, "2")]
    append_extract_file(source, "arrivage", [make_document_insert(1)])
    assert collect_sorted_rows(
        Database.open(spark, tmp_path / "tuesday").feed(), "id"
    ) == [(1,)]
    assert collect_sorted_rows(
        stream_feed_traffic(spark, tmp_path / "tuesday"), "n_requests"
    ) == [(1,)]


def test_staged_statements_match_sequential_execution(spark, sample, tmp_path):
    staged = (
        connect_duckdb(sample)
        .sql("FROM saisie ORDER BY instruction_id, cible, id")
        .to_arrow_table()
    )
    statements = groupby(
        staged.to_pylist(), key=lambda row: (row["instruction_id"], row["cible"])
    )
    model = ReferenceModel(spark, sample)
    expected = model.run_statements([list(rows) for _, rows in statements])
    result = insert_staged_rows(spark, sample, tmp_path).toArrow().to_pylist()
    assert len(result) == len(expected)
    assert {
        r["staged_id"]: (r["outcome"], r["created_at"], r["lu"]) for r in result
    } == expected
    assert_same_row_counts(spark, tmp_path, model)


def test_statement_sees_only_rows_from_earlier_accepted_statements(spark, tmp_path):
    message = {
        "id": "70",
        "thread_id": "07",
        "sender_role": "patient",
        "contenu": "Made up",
    }
    recipient = {"message_id": "70", "role": "professionnel", "pro_id": "1"}
    cases = [
        (1, "message", message, "refused"),
        (2, "msg_thread", {"id": "7"}, "refused"),
        (2, "msg_thread", {"created_at": None}, "refused"),
        (3, "msg_thread", {"id": "7"}, "inserted"),
        (3, "msg_thread", {}, "inserted"),
        (4, "message", message, "inserted"),
        (5, "message", message | {"thread_id": "999"}, "skipped"),
        (6, "message_destinataire", recipient, "inserted"),
        (6, "message_destinataire", recipient | {"lu": "true"}, "skipped"),
        (7, "message", message | {"id": "71", "thread_id": "9"}, "refused"),
        (8, "nowhere", {}, "refused"),
    ]
    staged = [
        (n, *row[:2], MONDAY, list(row[2].items())) for n, row in enumerate(cases)
    ]
    result_df = insert_staged_rows(
        spark,
        write_extracts(tmp_path / "in", {**CLINIC, "saisie": staged}),
        tmp_path / "out",
    )
    assert collect_sorted_rows(result_df, "staged_id", "outcome") == [
        (n, row[3]) for n, row in enumerate(cases)
    ]
    assert collect_sorted_rows(spark.table("msg_thread"), "id") == [(1,), (7,), (9,)]
    recipients_df = spark.table("message_destinataire").filter("message_id = 70")
    assert collect_sorted_rows(recipients_df, "pos", "lu") == [(1, False)]
    assert dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out/refused")), "staged_id", "reasons"
        )
    ) == {
        0: ["foreign_key:thread_id"],
        1: None,
        2: ["not_null:created_at"],
        9: ["foreign_key:thread_id"],
        10: ["unknown_table"],
    }
