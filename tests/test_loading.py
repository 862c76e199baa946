from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from carefold import Database
from carefold.catalogue import get_runnable_commands
from carefold.jobs.bootstrap import bootstrap_load, load_code_lists
from carefold.jobs.bootstrap_sql import BOOTSTRAP_LOAD
from carefold.jobs.runner import JobRejectedError
from carefold.model import TABLES
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch
from tests.building import (
    append_extract_file,
    get_file_mtimes,
    make_dataframe,
    write_extracts,
)
from tests.clinic import CLINIC
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

RULE_CHECKS = [
    name
    for name in get_runnable_commands()
    if name.startswith("check_") and "value_set" not in name
]


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    output = tmp_path_factory.mktemp("loaded")
    bootstrap_load(spark, awkward, output)
    return output


@pytest.fixture(scope="module")
def loaded_clinic(spark, clinic, tmp_path_factory):
    output = tmp_path_factory.mktemp("loaded_clinic")
    bootstrap_load(spark, clinic, output, strict=True)
    return output


@pytest.mark.parametrize("name", RULE_CHECKS)
def test_loaded_tables_pass_integrity_checks(spark, awkward, loaded, name):
    check = get_runnable_commands()[name]
    assert not check(spark, awkward).isEmpty()
    assert check(spark, loaded).isEmpty()


def test_repeated_load_writes_nothing_and_reregisters_views(spark, awkward, loaded):
    mtimes = get_file_mtimes(loaded)
    spark.range(1).createOrReplaceTempView("patient")
    counts = dict(
        collect_sorted_rows(
            bootstrap_load(spark, awkward, loaded), "table_name", "n_loaded"
        )
    )
    assert get_file_mtimes(loaded) == mtimes
    assert {name: spark.table(name).count() for name in TABLES} == counts
    assert spark.table("v_analyse_resultat").count() == counts["analyse_resultat"] > 0


def test_resumed_load_matches_uninterrupted_load(
    spark, awkward, loaded, tmp_path, stop_at
):
    with stop_at("tables/message"):
        bootstrap_load(spark, awkward, tmp_path)
    with pytest.raises(FileNotFoundError, match="hasn't finished"):
        Database.open(spark, tmp_path)
    patient_mtimes = get_file_mtimes(tmp_path / "tables" / "patient")

    report_df = bootstrap_load(spark, awkward, tmp_path)
    assert (
        patient_mtimes
        and get_file_mtimes(tmp_path / "tables" / "patient") == patient_mtimes
    )
    assert_same_rows(report_df, bootstrap_load(spark, awkward, loaded))
    resumed_db = Database.open(spark, tmp_path)
    baseline_db = Database.open(spark, loaded)
    for name in TABLES:
        assert_same_rows(resumed_db.stored(name), baseline_db.stored(name))


def test_clustered_load_range_partitions_files_by_patient(
    spark, sample, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report_df = bootstrap_load(spark, sample, tmp_path, clustered=True)
    assert_matches_sql(report_df, BOOTSTRAP_LOAD, sample)
    files = sorted(tmp_path.glob("tables/analyse_resultat/*.parquet"))
    patient_ids = [
        p for file in files for p in pq.read_table(file)["patient_id"].to_pylist()
    ]
    assert len(files) > 1 and patient_ids == sorted(patient_ids)


def test_strict_load_reports_cascading_violations_and_writes_no_tables(spark, tmp_path):
    source = write_extracts(tmp_path / "in", CLINIC)
    append_extract_file(
        source,
        "patient",
        [(3, None, None, "Sans nom"), (4, "000000000000001", "A", "B")],
    )
    day = date(2025, 1, 1)
    append_extract_file(
        source, "analyse_resultat", [(2, 3, 1, 2, "FER", day, day), (3, 4, 1, 2, "fer")]
    )
    with pytest.raises(JobRejectedError) as exc_info:
        bootstrap_load(spark, source, tmp_path / "out", strict=True)
    expected_violations = [
        "not_null:date_resultat",
        "foreign_key:patient_id",
        "foreign_key:type_analyse_code",
    ]
    assert collect_sorted_rows(exc_info.value.rows) == [
        ("analyse_resultat", 2, 0, ["foreign_key:patient_id"]),
        ("analyse_resultat", 3, 0, expected_violations),
        ("patient", 3, 0, ["not_null:nom"]),
    ]
    assert not (tmp_path / "out" / "tables").exists()


def test_missing_extract_fails_load_before_writing_tables(spark, tmp_path):
    for name in CLINIC.keys() - {"alerte"}:
        append_extract_file(tmp_path / "in", name, CLINIC[name])
    with pytest.raises(AnalysisException, match="alerte"):
        bootstrap_load(spark, tmp_path / "in", tmp_path / "out")
    assert not (tmp_path / "out" / "tables").exists()


def test_job_rejects_output_directory_it_does_not_own(spark, clinic, loaded):
    mtimes = get_file_mtimes(clinic)
    for existing_dir in (clinic, loaded):
        with pytest.raises(FileExistsError):
            bootstrap_load(spark, clinic, existing_dir)
    assert get_file_mtimes(clinic) == mtimes


@pytest.mark.parametrize(
    "name",
    [
        "appointment_participants",
        "appointment_subtotals",
        "facility_appointment_load",
        "find_replayed_rows",
        "latest_result_before_appointment",
        "message_recipients",
        "overlapping_appointments",
        "patient_summary",
        "patient_timeline",
        "table_row_counts",
    ],
)
def test_query_results_match_on_valid_extracts_and_loaded_tables(
    spark, clinic, loaded_clinic, name, capsys
):
    query = get_runnable_commands()[name]
    result_df = query(spark, loaded_clinic)
    assert_same_rows(result_df, query(spark, clinic))
    result_df.explain()
    assert "collect_list(struct(pos" not in capsys.readouterr().out


def test_strict_load_excludes_long_text_from_parent_joins_and_makes_no_extra_copy(
    spark, clinic, tmp_path, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    long_text_shuffles = []

    def spy_on_writes(cls, method_name):
        original_write = getattr(cls, method_name)

        def write_spy(target, rows, *args, **options):
            plan = spark._jvm.PythonSQLUtils.explainString(
                rows._jdf.queryExecution(), "formatted"
            )
            plan_nodes = [node for node in plan.split("\n\n") if "resume_texte" in node]
            long_text_shuffles.extend(
                target for node in plan_nodes if ") Exchange" in node
            )
            return original_write(target, rows, *args, **options)

        monkeypatch.setattr(cls, method_name, write_spy)

    spy_on_writes(Location, "publish")
    spy_on_writes(Scratch, "keep")
    checkpoint_mtimes = get_file_mtimes(Path(spark.conf.get("spark.checkpoint.dir")))
    bootstrap_load(spark, clinic, tmp_path, strict=True)
    # Expect one shuffle for the loaded lab results and one for the rejected ones.
    assert (
        len(long_text_shuffles)
        == len({target.path for target in long_text_shuffles})
        == 2
    )
    assert (
        get_file_mtimes(Path(spark.conf.get("spark.checkpoint.dir")))
        == checkpoint_mtimes
    )
    assert len(list(tmp_path.glob("*/analyse_resultat"))) == 2


def test_load_code_lists_adds_codes_without_overwriting_labels(spark, clinic, tmp_path):
    entries = [
        ("tre_profession", "GEN", "Another label"),
        ("tre_profession", "DIET", None),
        ("tre_profession", "DIET", "Diététique"),
        ("jdv_profession_autorisee", "DIET", None),
        ("jdv_profession_autorisee", "NOWHERE", None),
    ]
    code_lists_df = load_code_lists(spark, clinic, tmp_path / "first", entries)
    assert collect_sorted_rows(
        code_lists_df.filter("code IN ('GEN', 'DIET', 'NOWHERE')")
    ) == [
        ("jdv_profession_autorisee", "DIET", None, 19),
        ("jdv_profession_autorisee", "GEN", None, 14),
        ("tre_profession", "DIET", "Diététique", 18),
        ("tre_profession", "GEN", "Généraliste", 3),
    ]
    rejected_df = spark.read.parquet(
        str(tmp_path / "first/rejected/jdv_profession_autorisee")
    )
    assert collect_sorted_rows(rejected_df, "code", "broken_rules") == [
        ("NOWHERE", ["foreign_key:code"])
    ]

    table = [(n, *entry) for n, entry in enumerate(entries)]
    table = make_dataframe(
        spark, table, "id bigint, liste string, code string, libelle string"
    )
    assert_same_rows(
        load_code_lists(spark, tmp_path / "first", tmp_path / "again", table),
        code_lists_df,
    )
