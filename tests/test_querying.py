"""Tests for ad-hoc SQL, listing query parameters, and the CLI."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException, ParseException

from carefold import Database
from carefold.cli import main
from carefold.jobs.exports import sql_select_any
from carefold.model import TABLES
from carefold.plans import agenda, care_teams, directory, messaging, patients
from carefold.plans.adhoc import NotASelectError, select
from carefold.plans.documents import cohort_documents
from carefold.plans.lab_results import cohort_lab_results
from carefold.plans.views import VIEWS
from tests.building import append_extract_file
from tests.clinic import CLINIC
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "view, added",
    [
        ("v_professionnel", [("Généraliste", "Doctorat"), ("Sage-femme", "Doctorat")]),
        (
            "v_situation_exercice",
            [
                ("Arnavel", "Odile", "Maison des Tilleuls", "Vacation"),
                ("Brossec", "Yann", "Laboratoire du Pont", "Vacation"),
            ],
        ),
        ("v_rendez_vous", [("Maison des Tilleuls", "Visite")]),
        ("v_document", [("Lettre", "Arnavel", "Odile", None)]),
        (
            "v_analyse_resultat",
            [
                (
                    "Ferritine",
                    "Calvière",
                    "Inès",
                    "Arnavel",
                    "Odile",
                    "Laboratoire du Pont",
                )
            ],
        ),
    ],
)
def test_view_appends_labels_and_names_to_base_rows(spark, clinic, view, added):
    base_rows = collect_sorted_rows(
        Database.open(spark, clinic).stored(VIEWS[view].base)
    )
    expected = [
        row + extra_values for row, extra_values in zip(base_rows, added, strict=True)
    ]
    assert (
        collect_sorted_rows(select(spark, clinic, f"SELECT * FROM {view};")) == expected
    )


def test_sql_uses_latest_source_and_exposes_visible_columns(spark, clinic, empty):
    assert select(spark, clinic, "SELECT * FROM patient").count() == 2
    assert select(spark, empty, "SELECT * FROM patient").count() == 0
    result_df = select(
        spark, empty, "SELECT * FROM IDENTIFIER(:name)", {"name": "tre_diplome"}
    )
    assert result_df.columns == ["code", "libelle"] and result_df.isEmpty()
    assert all(
        spark.table(name).columns == t.visible_columns for name, t in TABLES.items()
    )


def test_sql_on_partial_source_does_not_fall_back_to_previous_source(
    spark, clinic, tmp_path
):
    select(spark, clinic, "SELECT 1 FROM patient, v_document")
    for extract in ("professionnel", "nomenclature", "document_medical"):
        append_extract_file(tmp_path, extract, CLINIC[extract])
    assert select(spark, tmp_path, "SELECT * FROM v_professionnel").count() == 2
    for name in ("patient", "v_document"):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            select(spark, tmp_path, f"SELECT * FROM {name}")


def test_sort_order_is_preserved_across_part_files(spark, clinic, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.files.maxPartitionBytes", "2k")
    df = sql_select_any(
        spark, clinic, tmp_path / "out", "SELECT * FROM range(999) ORDER BY -id"
    )
    assert len(list(tmp_path.glob("out/part-*"))) > 1 and df.rdd.getNumPartitions() > 1
    assert df.collect() == [(n, f'{{"id":{999 - n}}}', 999) for n in range(1, 1000)]


def test_export_counts_empty_result_and_renames_duplicate_columns(spark, clinic):
    assert collect_sorted_rows(
        sql_select_any(spark, clinic, text="SELECT 1 WHERE false")
    ) == [(None, None, 0)]
    duplicate_columns_df = sql_select_any(
        spark, clinic, text="SELECT 1 AS a, 2 AS a, 3 AS a_2"
    )
    assert json.loads(duplicate_columns_df.first().json) == {"a": 1, "a_3": 2, "a_2": 3}


def test_parameter_binding_prevents_sql_injection(spark, clinic):
    df = select(
        spark, clinic, "\n sElEcT id FROM patient WHERE date_naissance < ?", [date.max]
    )
    assert collect_sorted_rows(df) == [(1,), (2,)]
    name_query = "SELECT id FROM patient WHERE nom = :nom"
    assert collect_sorted_rows(
        select(spark, clinic, name_query, {"nom": "Dormac"})
    ) == [(2,)]
    assert select(spark, clinic, name_query, {"nom": "x' OR '1' = '1"}).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        None,
        " ",
        "DROP VIEW patient",
        "selection",
        "select_1",
        "WITH t AS (SELECT 1) TABLE t",
    ],
)
def test_non_select_text_is_rejected_before_opening_source(text):
    with pytest.raises(NotASelectError):
        select(None, "nowhere", text)


@pytest.mark.parametrize(
    "text, error",
    [
        ("SELECT surname FROM patient", AnalysisException),
        ("SELECT 1; DROP VIEW patient", ParseException),
        ("SELECT * INTO copy FROM patient", ParseException),
    ],
)
def test_sql_errors_propagate_without_side_effects(spark, clinic, text, error):
    with pytest.raises(error):
        select(spark, clinic, text)
    assert spark.table("patient").count() == 2


def test_supports_recursive_ctes_lateral_joins_and_set_operations(spark, clinic):
    recursive_query = """
        SELECT count(*) FROM (
            WITH RECURSIVE months (starts) AS (
                SELECT date_debut FROM situation_exercice WHERE id = 2
                UNION ALL SELECT add_months(starts, 1) FROM months WHERE starts < '2024-12-01')
            SELECT * FROM months)"""
    lateral_query = """
        SELECT nom, professionnel_id FROM patient p, LATERAL (
            SELECT professionnel_id FROM cercle_de_soin WHERE patient_id = p.id
            ORDER BY date_debut DESC LIMIT 1)"""
    except_query = "SELECT id FROM patient EXCEPT SELECT patient_id FROM rdv_patient"
    assert collect_sorted_rows(select(spark, clinic, recursive_query)) == [(4,)]
    assert collect_sorted_rows(select(spark, clinic, lateral_query)) == [
        ("Calvière", 2)
    ]
    assert collect_sorted_rows(select(spark, clinic, except_query)) == [(2,)]


@pytest.mark.parametrize(
    "listing, column",
    [
        (directory.entity_facilities, "entity_id"),
        (directory.practitioner_post_history, "professionnel_id"),
        (directory.facility_staff, "structure_id"),
        (care_teams.condition_cohorts, "code"),
        (care_teams.patient_care_team, "patient_id"),
        (care_teams.practitioner_caseload, "professionnel_id"),
        (agenda.facility_agenda, "structure_id"),
        (agenda.appointment_participants, "rdv_id"),
        (messaging.message_recipients, "message_id"),
        (messaging.practitioner_unread_alerts, "cible_pro_id"),
        (messaging.facility_alert_backlog, "structure_id"),
    ],
)
def test_filtered_listing_matches_subset_of_full_listing(
    spark, sample, listing, column
):
    full_df = listing(spark, sample)
    subset_df = full_df.filter(f"{column} IS NOT NULL AND hash({column}) % 2 = 0")
    assert 0 < subset_df.count() < full_df.count()
    assert_same_rows(listing(spark, sample, subset_df.select(column)), subset_df)


@pytest.mark.parametrize("listing", [cohort_documents, cohort_lab_results])
def test_cohort_accepts_any_table_with_patient_ids(spark, clinic, listing):
    db = Database.open(spark, clinic)
    assert collect_sorted_rows(
        listing(spark, clinic, db.stored("cercle_de_soin")), "id"
    ) == [(1,)]
    assert collect_sorted_rows(listing(spark, clinic, "ASTH"), "id") == [(1,)]
    assert listing(
        spark, clinic, db.stored("patient").filter("nom = 'Dormac'")
    ).isEmpty()


def test_shallow_and_deep_pagination_returns_each_patient_once(
    spark, awkward, monkeypatch
):
    all_patients = patients.patient_page(spark, awkward, skip=0, size=500).collect()
    monkeypatch.setattr(patients, "SHALLOW_PAGE_ROWS", 30)
    pages = [
        patients.patient_page(spark, awkward, offset, 30).collect()
        for offset in (0, 30, 60)
    ]
    assert len(all_patients) == 80 and sum(pages, []) == all_patients


def test_first_patients_are_ordered_and_preview_returns_subset(spark, awkward, clinic):
    stored = collect_sorted_rows(
        Database.open(spark, awkward).stored("patient"), "id", "nom", "prenom"
    )
    assert [
        row[:3] for row in patients.first_patients(spark, awkward).collect()
    ] == stored[:20]
    assert (
        len(
            set(collect_sorted_rows(patients.preview_patients(spark, awkward)))
            & set(stored)
        )
        == 5
    )
    assert patients.preview_patients(spark, clinic).count() == 2


def test_cli_parses_typed_options_and_writes_results(spark, clinic, tmp_path):
    options = [
        "--prefix",
        "Dor",
        "--born-to",
        "2020-01-01",
        "--json",
        str(tmp_path / "found"),
    ]
    assert main(["patient_name_search", str(clinic), *options]) == 0
    lines = [
        line
        for f in tmp_path.glob("found/part-*")
        for line in f.read_text().splitlines()
    ]
    assert [json.loads(line)["nom"] for line in lines] == ["Dormac"]


def test_cli_prints_results_and_errors(spark, clinic, capsys):
    options = [
        "--text",
        "SELECT nom FROM patient WHERE id = :id",
        "--args",
        '{"id": 2}',
    ]
    assert main(["sql_select_any", str(clinic), *options]) == 0
    assert '{"nom":"Dormac"}' in capsys.readouterr().out
    assert main(["sql_select_any", str(clinic), "--text", "DROP VIEW patient"]) == 1
    assert "SELECT" in capsys.readouterr().err
