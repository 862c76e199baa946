"""Check which tables `apply_committed_lots` broadcasts, regardless of Spark's size estimates."""

import re

from carefold.jobs.lots import apply_committed_lots
from carefold.operators import joins
from tests.building import request, write_extracts
from tests.clinic import CLINIC
from tests.comparison import collect_sorted_rows


def test_apply_committed_lots_does_not_broadcast_unbounded_tables(
    spark, tmp_path, monkeypatch, capsys
):
    # Insert a synthetic patient, add a care team and an appointment, then delete and reinsert.
    patient_insert = "insert", "patient", {"ins": "k", "nom": "N", "prenom": "P"}
    care_team = {
        "ins": "k",
        "rpps": "00000000001",
        "role_code": "SUIVI",
        "date_debut": "2025-03-01",
    }
    operations = [
        patient_insert,
        ("insert", "cercle_de_soin", care_team | {"pathologie_code": "ASTH"}),
        ("insert", "rendez_vous", {"type_rdv_code": "VISITE", "patients": ["k"]}),
        ("delete", "patient", {"ins": "k"}),
        patient_insert,
    ]
    feed = [
        request(n, action, table, **payload)
        for n, (action, table, payload) in enumerate(operations)
    ]
    feed.append(request(5, "insert", "patient", lot=2))
    input_dir = write_extracts(tmp_path, {**CLINIC, "arrivage": feed})

    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    outcomes = collect_sorted_rows(
        apply_committed_lots(spark, input_dir), "request_id", "outcome", "n_dependent"
    )

    assert outcomes == [
        *[(0, "applied", 0), (1, "applied", 0), (2, "applied", 1), (3, "applied", 2)],
        *[(4, "applied", 0), (5, "refused", 0)],
    ]
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    # The first FileScan listed after a BroadcastExchange is the scan that feeds it.
    broadcast_scans = [
        scan
        for plan in plans
        for scan in re.findall(
            r"BroadcastExchange.*?FileScan parquet \[(.*?)\]", plan, re.DOTALL
        )
    ]
    assert (
        broadcast_scans
        and [columns for columns in broadcast_scans if "liste#" not in columns] == []
    )


def test_broadcast_depends_on_row_count_not_estimated_size(spark, capsys):
    for n_rows, is_broadcast in [
        (joins.BROADCAST_ROWS, True),
        (joins.BROADCAST_ROWS + 1, False),
    ]:
        spark.range(10).join(
            joins.broadcast_if_small(spark.range(n_rows), n_rows), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) is is_broadcast
