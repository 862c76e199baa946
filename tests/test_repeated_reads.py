"""Tests that multi-step jobs avoid redundant table scans.

All names, identifiers and requests are synthetic.
"""

import pytest

from carefold import Database
from carefold.functions.dates import utc
from carefold.jobs.appending import insert_rows
from carefold.jobs.increments import apply_feed_increments
from carefold.jobs.inserts import apply_insert_feed, insert_care_team
from carefold.jobs.lots import apply_committed_lots
from carefold.jobs.staged import insert_staged_rows
from tests.building import request, write_extracts
from tests.clinic import CLINIC, MONDAY
from tests.comparison import collect_sorted_rows

INS, RPPS = "000000000000001", "00000000001"
CARE = {"ins": INS, "rpps": RPPS, "role_code": "SUIVI", "date_debut": "2025-03-01"}
RESULT = {"ins": INS, "type_analyse_code": "FER", "date_resultat": "2025-03-01"}


@pytest.fixture
def plans(spark, monkeypatch, setting):
    """Capture the physical plan of every DataFrame written or collected during a test."""
    setting("spark.sql.maxMetadataStringLength", "1000")
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    return captured_plans


def find_file_scans(plans, *substrings):
    """Return the FileScan lines containing every substring in their columns, filters or path."""
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    return [
        scan for scan in scans if all(substring in scan for substring in substrings)
    ]


def test_increment_report_scans_tables_once_and_ignores_duplicates(
    spark, tmp_path, plans
):
    first_increment = [
        request(1, "insert", "analyse_resultat", **RESULT),
        request(
            2,
            "insert",
            "rendez_vous",
            type_rdv_code="VISITE",
            patients=[INS, INS, None],
        ),
        request(3, "insert", "patient", ins=None, nom="N", prenom="P"),
    ]
    second_increment = [
        request(4, "insert", "analyse_resultat", **RESULT),
        request(5, "delete", "patient", ins=INS),
        request(6, "delete", "patient", ins=None),
        request(7, None, None),
    ]
    feed = [
        (*row[:3], utc(2024, 1, 1), *row[4:]) for row in first_increment
    ] + second_increment
    duplicated_extracts = {
        "arrivage": feed * 2,
        "analyse_resultat": CLINIC["analyse_resultat"] * 2,
    }
    report_df = apply_feed_increments(
        spark, write_extracts(tmp_path, CLINIC | duplicated_extracts)
    )

    counts = {row[:2]: row[2:] for row in collect_sorted_rows(report_df)}
    assert len(counts) == 32
    for table_name, expected in {
        "analyse_resultat": [(1, 1, 0, 2), (1, 1, 3, 0)],
        "patient": [(1, 1, 0, 3), (2, 0, 1, 2)],
        "rdv_patient": [(0, 1, 0, 2), (0, 0, 2, 0)],
        "msg_thread": [(0, 0, 0, 1), (0, 0, 0, 1)],
    }.items():
        assert [counts[1, table_name], counts[2, table_name]] == expected
    report_plans = [plan for plan in plans if "n_deleted" in plan]
    assert len(find_file_scans(report_plans, "tables/analyse_resultat")) == 1
    assert not find_file_scans(report_plans, "analyse_resultat.parquet")


def test_insert_does_not_recompute_lookups_or_max_id(spark, tmp_path, plans):
    bodies = [CARE, CARE | {"pathologie_code": "ASTH"}, CARE | {"ins": "nobody"}]
    feed = [
        request(n, "insert", "cercle_de_soin", **body)
        for n, body in enumerate(bodies * 2)
    ]
    source = write_extracts(tmp_path / "in", CLINIC | {"arrivage": feed})
    inserted_df = insert_care_team(spark, source, tmp_path / "out")

    assert collect_sorted_rows(inserted_df, "request_id", "id") == [
        (0, 3),
        (1, 4),
        (3, 5),
    ]
    assert Database.open(spark, tmp_path / "out").last_ids == {"cercle_de_soin": 5}
    assert len(find_file_scans(plans, "patient.parquet")) == 2
    assert len([plan for plan in plans if "partial_max(id" in plan]) == 1


def test_unmatched_value_lookup_runs_once_for_all_tables(spark, tmp_path, plans):
    bad_keys = {
        "structure_nom": INS,
        "patients": [RPPS, RPPS, None, INS],
        "professionnels": [""],
    }
    feed = [
        request(1, "insert", "rendez_vous", type_rdv_code="VISITE", **bad_keys),
        request(2, "insert", "rendez_vous", type_rdv_code="VISITE", patients=[]),
        request(
            3,
            "insert",
            "cercle_de_soin",
            **CARE | {"ins": RPPS, "pathologie_code": None}
        ),
        request(4, "insert", "analyse_resultat", **RESULT),
    ]
    patients = [*CLINIC["patient"], (3, None, "N", "P"), (4, INS, "N", "P")]
    source = write_extracts(
        tmp_path / "in", CLINIC | {"arrivage": feed * 2, "patient": patients}
    )
    apply_insert_feed(spark, source, tmp_path / "out")

    def read_unmatched(table_name):
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out/unmatched" / table_name))
        )

    assert read_unmatched("rendez_vous") == [
        (1, "patients", RPPS, True),
        (1, "professionnels", "", True),
        (1, "structure_nom", INS, False),
    ]
    assert read_unmatched("cercle_de_soin") == [(3, "ins", RPPS, False)]
    assert read_unmatched("analyse_resultat") == read_unmatched("patient") == []
    assert (
        len(
            find_file_scans(
                [plan for plan in plans if "in_list" in plan], "tables/patient"
            )
        )
        == 1
    )


def write_staged_statements(folder, records):
    """Write the clinic extracts plus staged rows given as (id, statement, table, values)."""
    staged_rows = [
        (*row[:3], MONDAY, row[3] and list(row[3].items())) for row in records
    ]
    return write_extracts(folder, CLINIC | {"saisie": staged_rows})


def test_staged_row_scans_are_partition_pruned_by_target_table(spark, tmp_path, plans):
    lab_result = {
        "patient_id": "1",
        "type_analyse_code": "NEW",
        "date_resultat": "2025-03-01",
    }
    records = [
        (1, 1, "tre_type_analyse", {"code": "NEW", "libelle": "New"}),
        (2, 2, "tre_type_doc", {"code": "NEW", "libelle": "New"}),
        (3, 3, "analyse_resultat", lab_result),
    ]
    outcomes_df = insert_staged_rows(spark, write_staged_statements(tmp_path, records))

    assert collect_sorted_rows(outcomes_df, "outcome") == [("inserted",)] * 3
    assert (
        len(find_file_scans(plans, "_place", "PartitionFilters: [isnotnull(cible")) == 3
    )
    # A table with no unique key is scanned for its max ID and its rows, but not for conflicts.
    assert len(find_file_scans(plans, "analyse_resultat.parquet")) == 2
    assert (
        len(
            find_file_scans(
                plans, "nomenclature.parquet", "ReadSchema: struct<id:bigint>"
            )
        )
        == 1
    )


def test_staged_insert_handles_null_keys_missing_values_and_duplicate_ids(
    spark, tmp_path
):
    patient = {"nom": "", "prenom": "P"}
    records = [
        (1, 1, "patient", patient | {"ins": None}),
        (2, 1, "patient", patient | {"ins": None}),
        *[(3, 2, "patient", patient | {"ins": ""})] * 2,
        (4, 3, "patient", patient | {"ins": ""}),
        (5, 4, "patient", None),
        (6, 5, "", patient),
        (7, 6, "tre_type_doc", {"code": "B", "libelle": "B"}),
        (8, 7, "tre_type_rdv", {"code": "B", "libelle": "B"}),
    ]
    source = write_staged_statements(tmp_path / "in", records)
    insert_rows(
        spark,
        source,
        "tre_type_doc",
        [{"code": "A", "libelle": "A"}],
        tmp_path / "first",
    )
    outcomes_df = insert_staged_rows(spark, tmp_path / "first", tmp_path / "out")

    assert [
        outcome
        for _, outcome in collect_sorted_rows(outcomes_df, "staged_id", "outcome")
    ] == [
        *["inserted"] * 4,
        *["skipped", "refused", "refused", "inserted", "inserted"],
    ]
    inserted_df = spark.table("patient").filter("id > 2")
    assert collect_sorted_rows(inserted_df, "id", "ins") == [
        (3, None),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    last_ids = Database.open(spark, tmp_path / "out").last_ids
    assert last_ids == {"patient": 6, "tre_type_doc": 17, "tre_type_rdv": 16}


def test_lots_scan_references_and_compute_parent_validity_once(spark, tmp_path, plans):
    facility = {"nom": "", "type_identifiant_code": "REG", "identifiant": ""}
    appointment = {
        "type_rdv_code": "VISITE",
        "structure_nom": "",
        "patients": [INS, None, INS],
    }
    operations = [
        ("insert", "patient", {"ins": None, "nom": "N", "prenom": "P"}),
        ("insert", "patient", {"ins": INS, "nom": "N", "prenom": "P"}),
        ("insert", "structure", facility | {"raison_sociale": "Les Tilleuls"}),
        *[("insert", "cercle_de_soin", CARE | {"pathologie_code": "ASTH"})] * 2,
        ("insert", "analyse_resultat", RESULT),
        ("insert", "analyse_resultat", RESULT | {"ins": ""}),
        ("insert", "rendez_vous", appointment),
        ("delete", "patient", {"ins": INS}),
    ]
    feed = [
        request(n, op, table, **body) for n, (op, table, body) in enumerate(operations)
    ]
    feed.append(request(9, None, None, lot=2))
    # Patient 40 and facility 50 are dangling references, so new rows must not reuse those IDs.
    orphans = [(2, 40, None, 50), (3, 2**63 - 2, None, None)]
    overrides = {
        "arrivage": feed * 2,
        "analyse_resultat": [*CLINIC["analyse_resultat"], *orphans] * 2,
    }
    source = write_extracts(tmp_path / "in", CLINIC | overrides)
    outcomes = collect_sorted_rows(
        apply_committed_lots(spark, source, tmp_path / "out")
    )

    assert [row[2:] for row in outcomes] == [
        *[
            ("applied", 1, 0, 0),
            ("skipped", 0, 0, 0),
            ("applied", 1, 0, 0),
            ("applied", 1, 0, 0),
        ],
        *[
            ("skipped", 0, 0, 0),
            ("applied", 1, 0, 0),
            ("unmatched", 0, 0, 0),
            ("applied", 1, 1, 0),
        ],
        *[("applied", 1, 9, 1), ("refused", 0, 0, 0)],
    ]
    last_ids = Database.open(spark, tmp_path / "out").last_ids
    assert [last_ids[name] for name in ("patient", "structure", "professionnel")] == [
        41,
        51,
        2,
    ]
    # One scan each for the max ID, references or keys, retained rows, and per-request counts.
    assert len(find_file_scans(plans, "analyse_resultat.parquet")) == 4
    assert len(find_file_scans(plans, "patient.parquet")) == 4
    assert not find_file_scans(plans, "member#", "PartitionFilters: []")
