from datetime import date

import pytest

from carefold import Database
from carefold.functions.dates import utc
from carefold.integrity.checks import check_foreign_keys
from carefold.jobs import inserts
from carefold.jobs.alerts import raise_lab_alerts
from carefold.jobs.appending import insert_rows
from carefold.jobs.cascade import delete_rows
from carefold.jobs.runner import JobRejectedError
from carefold.jobs.transactions import feed_transaction_verdicts
from carefold.plans.adhoc import select
from tests.building import get_file_mtimes, make_dataframe, request, write_extracts
from tests.clinic import CLINIC, MONDAY
from tests.comparison import assert_same_rows, collect_sorted_rows

ALERT = {"type_code": "ANALYSE_RESULTAT", "payload_json": "{}"}
POST = {"professionnel_id": 1, "structure_id": 1, "mode_exercice_code": "VAC"}
MEMBER = {
    "patient_id": 2,
    "professionnel_id": 1,
    "role_code": "SUIVI",
    "date_debut": "2025-01-01",
}
RESULT = {"type_analyse_code": "FER", "date_resultat": "2025-03-01"}

# Synthetic requests. The first two reference people who are only inserted by later requests.
FEED = [
    request(1, "insert", "analyse_resultat", ins="new", rpps="new", **RESULT),
    request(
        2,
        "insert",
        "rendez_vous",
        type_rdv_code="VISITE",
        patients=["new", "nobody", None],
    ),
    request(3, "insert", "patient", ins="new", nom="Estran", prenom="Lou"),
    request(
        *(4, "insert", "professionnel"),
        **dict(
            rpps="new",
            nom="Faure",
            prenom="Al",
            profession_code="OSTEO",
            diplome_code="DOC",
        ),
    ),
    request(5, "insert", "analyse_resultat", lot=2, ins="nobody", **RESULT),
    request(
        6,
        "insert",
        "analyse_resultat",
        lot=2,
        type_analyse_code="fer",
        date_resultat="hier",
    ),
    request(7, "insert", "analyse_resultat", lot=3, ins="000000000000002", **RESULT),
]


@pytest.fixture(scope="module")
def with_feed(spark, tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("with_feed"), {**CLINIC, "arrivage": FEED}
    )


def read(spark, path, *columns):
    return collect_sorted_rows(spark.read.parquet(str(path)), *columns)


def test_insert_feed_applies_parents_first_and_resumes_after_interruption(
    spark, with_feed, tmp_path, stop_at
):
    with stop_at("tables/rdv_patient"):
        inserts.apply_insert_feed(spark, with_feed, tmp_path)
    report_df = inserts.apply_insert_feed(spark, with_feed, tmp_path)
    assert collect_sorted_rows(report_df.filter("n_requests > 0")) == [
        ("analyse_resultat", 4, 1, 1, 2),
        ("patient", 1, 0, 0, 1),
        ("professionnel", 1, 0, 0, 1),
        ("rendez_vous", 1, 0, 0, 1),
    ]

    output_db = Database.open(spark, tmp_path)
    assert len(output_db.written) == 11
    lab_results = collect_sorted_rows(
        output_db.stored("analyse_resultat"), "id", "patient_id", "prescripteur_id"
    )
    assert lab_results == [(1, 1, 1), (2, 3, 3), (3, 2, None)]
    assert collect_sorted_rows(output_db.stored("rdv_patient")) == [
        (1, 1, 1),
        (2, 3, 1),
    ]
    assert check_foreign_keys(spark, output_db).isEmpty()

    expected_errors = [
        "malformed:date_resultat",
        "missing:ins",
        "unknown_code:type_analyse_code",
    ]
    invalid_rows = read(
        spark, tmp_path / "invalid/analyse_resultat", "request_id", "sort_array(faults)"
    )
    assert invalid_rows == [(6, expected_errors)]
    assert read(spark, tmp_path / "unmatched/analyse_resultat") == [
        (5, "ins", "nobody", False)
    ]
    assert read(spark, tmp_path / "unmatched/rendez_vous") == [
        (2, "patients", "nobody", True)
    ]

    mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(inserts.apply_insert_feed(spark, with_feed, tmp_path), report_df)
    assert get_file_mtimes(tmp_path) == mtimes


@pytest.mark.parametrize(
    "insert, table, keyed",
    [
        (inserts.insert_patients, "patient", "ins IS NOT NULL"),
        (inserts.insert_practitioners, "professionnel", "true"),
        (inserts.insert_facilities, "structure", "true"),
        (inserts.insert_posts, "situation_exercice", "date_fin IS NULL"),
        (inserts.insert_care_team, "cercle_de_soin", "pathologie_id IS NOT NULL"),
    ],
)
def test_insert_preserves_existing_rows_and_skips_duplicate_keys(
    spark, awkward, tmp_path, insert, table, keyed
):
    inserted_df = insert(spark, awkward, tmp_path)
    assert not inserted_df.filter(keyed).isEmpty()
    existing_df = (
        Database.open(spark, tmp_path)
        .stored(table)
        .join(inserted_df, "id", "left_anti")
    )
    assert_same_rows(existing_df, Database.open(spark, awkward).stored(table))
    assert insert(spark, tmp_path).filter(keyed).isEmpty()


def test_insert_appointments_resumes_and_writes_one_row_per_patient_sharing_an_ins(
    spark, tmp_path, stop_at
):
    # Synthetic patients that all share the same placeholder INS.
    placeholder_patients = [(n, "0", "Inconnu", "X") for n in range(3, 103)]
    feed = [
        request(n, "insert", "rendez_vous", type_rdv_code="VISITE", patients=ins_values)
        for n, ins_values in enumerate(
            [["0", "000000000000002", "0"], ["000000000000001"], []]
        )
    ]
    tables = {
        **CLINIC,
        "patient": CLINIC["patient"] + placeholder_patients,
        "arrivage": feed,
    }
    source = write_extracts(tmp_path / "source", tables)
    output = tmp_path / "output"
    with stop_at("inserted/rdv_patient", after_writing=True):
        inserts.insert_appointments(spark, source, output)
    report_df = inserts.insert_appointments(spark, source, output)

    attendances = [(1, 1, 1), *((2, n, n - 1) for n in range(2, 103)), (3, 1, 1)]
    assert (
        sorted(collect_sorted_rows(Database.open(spark, output).stored("rdv_patient")))
        == attendances
    )
    assert (
        "patient_ids"
        not in spark.read.parquet(str(output / "inserted/rendez_vous")).columns
    )
    assert collect_sorted_rows(report_df, "id", "patient_ids", "professionnel_ids") == [
        (2, ",".join(map(str, range(2, 103))), ""),
        (3, "1", ""),
        (4, "", ""),
    ]


def test_deleted_ids_are_not_reused(spark, with_feed, tmp_path):
    inserted_df = inserts.insert_lab_results(spark, with_feed, tmp_path / "added")
    assert collect_sorted_rows(inserted_df, "id") == [(2,)]
    delete_rows(
        spark,
        tmp_path / "added",
        {"analyse_resultat": spark.range(9)},
        tmp_path / "none",
    )
    assert collect_sorted_rows(
        inserts.insert_lab_results(spark, tmp_path / "none"), "id"
    ) == [(3,)]


def test_one_invalid_request_rejects_entire_batch(spark, with_feed, tmp_path):
    feed_transaction_verdicts(spark, with_feed, tmp_path)
    assert read(spark, tmp_path / "committed/cible=analyse_resultat", "id") == [
        (1,),
        (7,),
    ]
    rejected_rows = read(
        spark, tmp_path / "refused", "id", "first_invalid_id", "size(faults)"
    )
    assert rejected_rows == [(5, 6, 0), (6, 6, 3)]
    report_df = inserts.apply_insert_feed(spark, tmp_path).filter(
        "cible = 'analyse_resultat'"
    )
    assert collect_sorted_rows(report_df) == [("analyse_resultat", 2, 0, 0, 2)]


def test_raise_lab_alerts_appends_to_existing_alerts(spark, clinic, tmp_path):
    raise_lab_alerts(spark, clinic, tmp_path, now=MONDAY)
    existing_alert, new_alert = collect_sorted_rows(
        Database.open(spark, tmp_path).stored("alerte")
    )
    assert new_alert == (2, *existing_alert[1:])


def test_insert_literal_rows_preserves_order_and_skips_only_duplicate_keys(
    spark, clinic
):
    ins_values = ["z", None, "000000000000001", "z", None]
    rows = [
        {"ins": ins, "nom": str(9 - n), "prenom": "A"}
        for n, ins in enumerate(ins_values)
    ]
    inserted_df = insert_rows(spark, clinic, "patient", rows)
    assert collect_sorted_rows(inserted_df, "id", "ins", "nom") == [
        (3, "z", "9"),
        (4, None, "8"),
        (5, None, "5"),
    ]


def test_insert_from_query_applies_casts_and_defaults(spark, clinic):
    query = (
        "SELECT id AS patient_id, 'LETTRE' AS type_document_code, 7 AS uri FROM patient"
    )
    documents_df = select(spark, clinic, query)
    inserted_df = insert_rows(
        spark, clinic, "document", documents_df, now=utc(2030, 1, 1)
    )
    epoch_seconds = int(utc(2030, 1, 1).timestamp())
    columns = ["id", "patient_id", "uri", "titre", "unix_seconds(created_at)"]
    assert collect_sorted_rows(inserted_df, *columns) == [
        (2, 1, "7", None, epoch_seconds),
        (3, 2, "7", None, epoch_seconds),
    ]


def test_new_recipients_are_appended_to_recipient_list(spark, clinic):
    rows = [(n, 1, "professionnel", pro_id) for n, pro_id in enumerate([1, 2, 2])]
    rows = make_dataframe(
        spark, rows, "n int, message_id bigint, role string, pro_id bigint"
    )
    inserted_df = insert_rows(spark, clinic, "message_destinataire", rows, order=["n"])
    assert collect_sorted_rows(inserted_df) == [(1, 2, "professionnel", 2, None, False)]


@pytest.mark.parametrize(
    "table, rows, n_added",
    [
        ("tre_profession", [{"code": "GEN", "libelle": "Another label"}], 0),
        ("situation_exercice", [{**POST, "date_debut": "2025-01-01"}], 0),
        (
            "situation_exercice",
            [{**POST, "date_debut": "2025-01-01", "date_fin": "2025-01-01"}],
            1,
        ),
        ("cercle_de_soin", [MEMBER] * 2, 2),
        ("cercle_de_soin", [{**MEMBER, "pathologie_id": 1}] * 2, 1),
        ("message", [{"thread_id": 1, "sender_role": "secretaire", "contenu": ""}], 1),
        ("alerte", [ALERT], 1),
        ("alerte", [], 0),
    ],
)
def test_insert_accepts_valid_rows_and_skips_unique_key_conflicts(
    spark, clinic, table, rows, n_added
):
    assert insert_rows(spark, clinic, table, rows).count() == n_added


@pytest.mark.parametrize(
    "table, row, rule",
    [
        ("alerte", {**ALERT, "lu": None}, "not_null:lu"),
        ("alerte", {**ALERT, "payload_json": ""}, "json:payload_json"),
        ("alerte", {**ALERT, "type_code": "AUTRE"}, "enum:type_code"),
        ("alerte", {**ALERT, "cible_struct_id": 3}, "foreign_key:cible_struct_id"),
        ("patient", {"nom": "A", "prenom": "B", "date_naissance": "hier"}, "type"),
        ("cercle_de_soin", {**MEMBER, "date_fin": date(2024, 12, 31)}, "check:period"),
        (
            "message_destinataire",
            {"message_id": 1, "role": "patient"},
            "check:one_target",
        ),
    ],
)
def test_insert_rejects_constraint_violations(
    spark, clinic, tmp_path, table, row, rule
):
    with pytest.raises(JobRejectedError) as exc_info:
        insert_rows(spark, clinic, table, [row], tmp_path)
    assert collect_sorted_rows(exc_info.value.rows, "broken_rules") == [([rule],)]
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize("column", ["id", "surname"])
def test_insert_rejects_explicit_ids_and_unknown_columns(spark, clinic, column):
    with pytest.raises(ValueError, match=column):
        insert_rows(spark, clinic, "patient", [{"nom": "A", "prenom": "B", column: 1}])
