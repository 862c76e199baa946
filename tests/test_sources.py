import json
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from carefold import Database, scratch_scope
from carefold.functions.dates import utc
from carefold.jobs.exports import export_json
from carefold.jobs.runner import JobRejectedError, run_once
from carefold.session import run_in_parallel
from carefold.sources.json_lines import ROW_COUNT_FILE
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch, materialize
from tests.building import make_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    table = Location(spark, str(tmp_path)) / "table"
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert not table.exists()
    table.publish(spark.range(2))
    table.publish(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert Path(scratch.folder.path).parent == checkpoint_dir
        assert scratch.keep(spark.range(3)).count() == 3
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_scope_cleans_up_own_and_parallel_step_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(1))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        outer_df = materialize(spark.range(2))
        with scratch_scope(spark):
            inner_scratches = [
                Scratch(spark),
                *run_in_parallel(spark, [lambda: Scratch(spark)]),
            ]
        assert not any(scratch.folder.exists() for scratch in inner_scratches)
        assert outer_df.count() == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert existing_df.count() == 1


def test_job_cleans_up_scratch_tables_unless_rejection_references_them(spark, tmp_path):
    db = Database.open(spark, tmp_path)
    scratch_dirs = []

    def succeed(folder):
        scratch_dirs.append(Scratch(spark).folder)
        return db

    def reject(folder):
        raise JobRejectedError("Made up for the test.", materialize(spark.range(1)))

    output_dir = run_once(db, None, "finishing", succeed)
    assert output_dir.exists() and not scratch_dirs[0].exists()
    with pytest.raises(JobRejectedError) as exc_info:
        run_once(db, None, "refusing", reject)
    assert collect_sorted_rows(exc_info.value.rows) == [(0,)]
    assert Path(Scratch(spark).folder.path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/w"}, sparkContext=context
            )
        )


def test_json_export_round_trips_and_does_not_overwrite(spark, tmp_path):
    timestamp = utc(2025, 1, 1) + timedelta(microseconds=1)
    schema = "id bigint, text string, day date, at timestamp, tags array<string>"
    rows = [
        (2**62, 'é\r\n"🙂' * 9000, date(1900, 1, 1), timestamp, ["a", None]),
        (2, ""),
        (3,),
    ]
    input_df = make_dataframe(spark, rows, schema)

    exported_df = export_json(input_df, tmp_path / "out")
    assert collect_sorted_rows(exported_df, "n_rows") == [(3,)] * 3
    assert (
        '{"id":3,"text":null,"day":null,"at":null,"tags":null}',
    ) in collect_sorted_rows(exported_df, "json")
    assert json.loads((tmp_path / "out" / ROW_COUNT_FILE).read_text()) == {"n_rows": 3}
    assert_same_rows(spark.read.schema(schema).json(str(tmp_path / "out")), input_df)
    with pytest.raises(FileExistsError):
        export_json(input_df, tmp_path / "out")
