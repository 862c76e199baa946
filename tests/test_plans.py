"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest

from carefold import Database
from carefold.catalogue import get_runnable_commands
from carefold.operators.frames import restrict
from carefold.session import JOIN_SETTINGS
from carefold.sources import database

READ_ONLY = {
    name: query
    for name, query in get_runnable_commands().items()
    if re.match(r"carefold\.(integrity|plans\.(?!networks))", query.__module__)
}

# Only these queries may shuffle to a single partition, because they apply a limit first.
TOP_K = {"first_patients", "preview_patients", "patient_page"}


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_avoids_cross_joins_python_udfs_and_single_partitions(
    spark, clinic, plan_of, name
):
    plan = plan_of(READ_ONLY[name](spark, clinic))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)
    assert name in TOP_K or "SinglePartition" not in plan


def test_report_on_view_pushes_down_filter_and_prunes_long_text_columns(
    spark, clinic, plan_of
):
    plan = plan_of(READ_ONLY["sql_select_report"](spark, clinic))
    assert "GreaterThanOrEqual(date_resultat,2025-01-01)" in plan
    assert "resume_texte" not in plan and "fichier_uri" not in plan


def test_only_small_terminology_tables_get_broadcast_hints(
    spark, clinic, plan_of, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        plan_of(READ_ONLY["v_analyse_resultat"](spark, clinic)).count(
            "BroadcastHashJoin"
        )
        == 1
    )
    monkeypatch.setattr(database, "BROADCAST_BYTES", 10)
    assert "Broadcast" not in plan_of(READ_ONLY["v_analyse_resultat"](spark, clinic))


def test_large_cohort_join_splits_skewed_partition(spark, plan_of, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(id || '')"
    )
    filtered_df = restrict(skewed_df, "key", spark.range(0, 90_000, 2))
    assert len(filtered_df.collect()) == 60_000
    assert "skew=true" in plan_of(filtered_df)


def test_table_is_deduplicated_once_for_all_foreign_key_checks(spark, sample, plan_of):
    orphans_df = READ_ONLY["check_foreign_keys"](spark, sample)
    orphans_df.collect()
    final_plan = plan_of(orphans_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("analyse_resultat.parquet") == 1


def test_database_open_preserves_user_spark_config(spark, clinic, setting):
    overridden_key, unset_key = list(JOIN_SETTINGS)[:2]
    setting(overridden_key, "false")
    spark.conf.unset(unset_key)
    Database.open(spark, clinic)
    assert (spark.conf.get(overridden_key), spark.conf.get(unset_key)) == (
        "false",
        JOIN_SETTINGS[unset_key],
    )
