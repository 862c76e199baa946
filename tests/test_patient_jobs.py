"""Test the tables written by the patient merge, cohort extraction and attendee insert jobs."""

from carefold import Database
from carefold.integrity.checks import check_foreign_keys, check_unique_keys
from carefold.jobs.inserts import insert_attendees
from carefold.jobs.patients import extract_cohort_model, merge_duplicate_patients
from carefold.plans.adhoc import select, table_row_counts
from tests.comparison import collect_sorted_rows


def test_patient_merge_is_idempotent_and_adds_no_key_violations(
    spark, awkward, tmp_path
):
    assert not merge_duplicate_patients(spark, awkward, tmp_path).isEmpty()
    assert merge_duplicate_patients(spark, tmp_path).isEmpty()
    for check in (check_foreign_keys, check_unique_keys):
        violations_before, violations_after = (
            collect_sorted_rows(check(spark, source), "table_name", "row_id")
            for source in (awkward, tmp_path)
        )
        assert set(violations_after) <= set(violations_before)


def test_cohort_extract_matches_report_and_adds_no_orphans(spark, awkward, tmp_path):
    report_df = extract_cohort_model(spark, awkward, tmp_path)
    row_counts_df = table_row_counts(spark, tmp_path).filter(
        "n_rows > 0 AND table_name NOT RLIKE '^(tre|jdv)_'"
    )
    assert collect_sorted_rows(row_counts_df) == collect_sorted_rows(
        report_df.groupBy("table_name").count()
    )
    assert (
        check_foreign_keys(spark, tmp_path)
        .exceptAll(check_foreign_keys(spark, awkward))
        .isEmpty()
    )
    assert str(awkward) not in str(Database.open(spark, tmp_path).describe())


def test_cohort_extract_accepts_custom_cohort_dataframe(spark, clinic):
    assert collect_sorted_rows(
        extract_cohort_model(spark, clinic, cohort=spark.range(2, 9))
    ) == [("patient", 2, 0, "cohort", False)]
    assert collect_sorted_rows(spark.table("patient"), "nom") == [("Dormac",)]


def test_insert_attendees_is_idempotent(spark, clinic, tmp_path):
    assert collect_sorted_rows(insert_attendees(spark, clinic, tmp_path)) == [(1, 2, 1)]
    assert collect_sorted_rows(spark.table("rdv_professionnel")) == [(1, 1), (1, 2)]
    assert collect_sorted_rows(
        select(spark, tmp_path, "SELECT * FROM rdv_professionnel")
    ) == [(1, 1), (1, 2)]
    assert insert_attendees(spark, tmp_path).isEmpty()
