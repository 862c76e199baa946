import pytest

from carefold import Database
from carefold.integrity.checks import check_foreign_keys
from carefold.jobs import deletes
from carefold.jobs.cascade import delete_rows
from carefold.jobs.runner import JobRejectedError
from carefold.plans.adhoc import select
from tests.building import get_file_mtimes, make_dataframe
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize(
    "delete",
    [
        deletes.delete_patients,
        deletes.delete_practitioners,
        deletes.delete_facilities,
        deletes.delete_legal_entities,
        deletes.delete_conditions,
        deletes.delete_expired_records,
        deletes.delete_participants,
    ],
)
def test_delete_is_idempotent_and_creates_no_orphans(spark, sample, tmp_path, delete):
    delete(spark, sample, tmp_path / "once")
    delete(spark, tmp_path / "once", tmp_path / "twice")
    assert not spark.read.parquet(str(tmp_path / "once/effects")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "twice/effects")).isEmpty()
    orphans_df = check_foreign_keys(spark, tmp_path / "twice")
    assert orphans_df.exceptAll(check_foreign_keys(spark, sample)).isEmpty()


def test_deleting_practitioner_cascades_or_sets_foreign_keys_to_null(
    spark, clinic, tmp_path
):
    mtimes_before = get_file_mtimes(clinic)
    delete_rows(spark, clinic, {"professionnel": spark.range(2)}, tmp_path)
    db = Database.open(spark, tmp_path)
    assert get_file_mtimes(clinic) == mtimes_before
    for table_name in ("professionnel", "situation_exercice", "cercle_de_soin"):
        assert collect_sorted_rows(db.stored(table_name), "id") == [(2,)]
    assert db.stored("rdv_professionnel").isEmpty() and db.stored("alerte").isEmpty()
    assert collect_sorted_rows(db.stored("message_destinataire"), "message_id") == [
        (2,)
    ]
    assert collect_sorted_rows(db.stored("message"), "id", "sender_pro_id") == [
        (1, None),
        (2, None),
    ]
    assert collect_sorted_rows(
        db.stored("document"), "patient_id", "auteur_prof_id"
    ) == [(1, None)]
    assert collect_sorted_rows(
        db.stored("analyse_resultat"), "prescripteur_id", "resume_texte"
    ) == [(None, "Bas")]


def test_cascade_takes_precedence_over_set_null(spark, clinic):
    keys_by_table = {
        name: spark.range(2) for name in ("professionnel", "patient", "msg_thread")
    }
    effects_df = delete_rows(spark, clinic, keys_by_table)
    assert collect_sorted_rows(
        effects_df.filter("table_name RLIKE 'document|message'")
    ) == [
        ("document", 1, 0, "deleted"),
        ("message", 1, 0, "deleted"),
        ("message", 2, 0, "deleted"),
        ("message_destinataire", 1, 1, "deleted"),
        ("message_destinataire", 2, 1, "deleted"),
    ]


def test_entire_delete_is_rejected_if_any_code_is_referenced(spark, clinic, tmp_path):
    selection = {"tre_profession": ["GEN", "OSTEO"]}
    with pytest.raises(JobRejectedError) as exc_info:
        deletes.delete_codes_restricted(spark, clinic, tmp_path, selection)
    assert collect_sorted_rows(exc_info.value.rows, "table_name", "row_id", "key") == [
        ("jdv_profession_autorisee", 14, "GEN"),
        ("professionnel", 1, "GEN"),
    ]
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize(
    "options",
    [
        {"selection": {"tre_profession": ["OSTEO", "never entered"]}},
        {"all_unused": True},
    ],
)
def test_unused_code_is_deleted(spark, clinic, tmp_path, options):
    deletes.delete_codes_restricted(spark, clinic, tmp_path, **options)
    professions_df = Database.open(spark, tmp_path).stored("tre_profession")
    assert collect_sorted_rows(professions_df, "code") == [("GEN",), ("SAGE",)]


def test_dry_run_reports_deletable_codes_without_deleting(spark, clinic, tmp_path):
    usage_df = deletes.delete_codes_restricted(spark, clinic, tmp_path)
    assert collect_sorted_rows(usage_df.filter("deletable"), "code") == [("OSTEO",)]
    assert Database.open(spark, tmp_path).stored("tre_profession").count() == 3


def test_deleting_individual_attendees_and_recipients_leaves_other_tables_unchanged(
    spark, clinic, tmp_path
):
    keys_by_table = {
        "rdv_patient": make_dataframe(
            spark, [(1, 1)], "rdv_id bigint, patient_id bigint"
        ),
        "rdv_professionnel": make_dataframe(
            spark, [(1, 2)], "rdv_id bigint, professionnel_id bigint"
        ),
        "message_destinataire": make_dataframe(
            spark, [(1, 1), (2, 1)], "message_id bigint, pro_id bigint"
        ),
    }
    delete_rows(spark, clinic, keys_by_table, tmp_path)
    assert Database.open(spark, tmp_path).written.keys() == {
        "rdv_patient",
        "message_destinataire",
    }
    assert select(spark, tmp_path, "SELECT * FROM rdv_patient").isEmpty()
    assert collect_sorted_rows(
        select(spark, tmp_path, "SELECT message_id FROM message_destinataire")
    ) == [(2,)]
    assert delete_rows(spark, tmp_path, keys_by_table).isEmpty()
