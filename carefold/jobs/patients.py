"""Jobs that merge duplicate patients and extract patient cohorts with their related rows."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from carefold.integrity.faults import build_row_locator, skip_conflicts
from carefold.jobs.runner import Output, fingerprint, run_once, write_table
from carefold.model import (
    CODE_LISTS,
    TABLES,
    VALUE_SET,
    Table,
    parents_first,
    references_to,
)
from carefold.operators.frames import restrict, union_all
from carefold.plans.adhoc import register_all
from carefold.plans.lookups import condition_cohort
from carefold.plans.networks import duplicate_patient_clusters
from carefold.session import run_in_parallel
from carefold.sources.database import Change, Database, Source
from carefold.sources.literals import literal_table
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch

# Foreign key to `patient`, by table name. Each referencing table has exactly one.
PATIENT_COLUMNS = {table.name: field.name for table, field in references_to("patient")}


def merge_duplicate_patients(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge each of the `duplicate_patient_clusters` into its oldest record; return the effects.

    Duplicates are `merged`, and rows referencing them are `moved` to the surviving record. A row
    that would violate a unique key is `dropped`: the survivor's existing row takes precedence,
    followed by the earliest moved row.
    """
    db = Database.open(spark, source)

    def run_job(folder: Location) -> Database:
        with Scratch(spark) as scratch:
            id_mapping = scratch.keep(
                duplicate_patient_clusters(spark, db)
                .filter("patient_id != cluster_id")
                .selectExpr(
                    "patient_id AS old_patient_id", "cluster_id AS new_patient_id"
                )
            )
            merged = id_mapping.withColumn("id", col("old_patient_id")).selectExpr(
                *build_row_locator(TABLES["patient"]),
                *id_mapping.columns,
                "'merged' AS effect",
            )
            effects = [
                merged,
                *(
                    _compute_merge_effects(db, TABLES[name], id_mapping)
                    for name in PATIENT_COLUMNS
                ),
            ]
            (folder / "effects").publish(union_all(effects))

        effects = (folder / "effects").read()
        max_row_ids = dict(effects.groupBy("table_name").max("row_id").collect())
        last_ids = {
            name: last_id
            for name, last_id in max_row_ids.items()
            if not TABLES[name].owner
        }
        tasks = [
            partial(write_table, folder, n, _apply_merge_effects(db, n, effects))
            for n in max_row_ids
        ]
        return db.after(Change(last_ids=last_ids), *run_in_parallel(spark, tasks))

    return (
        run_once(db, output, "merge_duplicate_patients", run_job) / "effects"
    ).read()


def _compute_merge_effects(
    db: Database, table: Table, id_mapping: DataFrame
) -> DataFrame:
    """Classify each row that references a merged patient as `moved` or `dropped`."""
    column = PATIENT_COLUMNS[table.name]
    stored = db.stored(table.name)
    remapped = stored.join(id_mapping, expr(f"{column} = old_patient_id"))
    remapped = remapped.withColumn(column, col("new_patient_id"))
    table_to_check = replace(
        table, unique=[key for key in table.unique if column in key.columns]
    )
    effect_expr = "'moved'"
    if table_to_check.natural_keys:
        survivor_ids = id_mapping.selectExpr(f"new_patient_id AS {column}")
        non_conflicting = skip_conflicts(
            table_to_check,
            remapped,
            table.locator,
            restrict(stored, column, survivor_ids),
        )
        remapped = remapped.join(
            non_conflicting.selectExpr(*table.locator, "true AS fits"),
            table.locator,
            "left",
        )
        effect_expr = "IF(fits, 'moved', 'dropped')"
    effects = remapped.selectExpr(
        *build_row_locator(table), *id_mapping.columns, f"{effect_expr} AS effect"
    )
    return db.without_copies(table.name, effects)


def _apply_merge_effects(db: Database, name: str, effects: DataFrame) -> DataFrame:
    table = TABLES[name]
    column = PATIENT_COLUMNS.get(name, "id")
    table_effects = effects.filter(f"table_name = '{name}'").withColumnRenamed(
        "row_id", table.row_id
    )
    df = (
        db.stored(name)
        .join(table_effects, table.locator, "left")
        .filter("effect IS NULL OR effect = 'moved'")
    )
    return df.withColumn(column, coalesce("new_patient_id", column))


def extract_cohort_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cohort: DataFrame | str = "AF-003",
) -> DataFrame:
    """Write a self-contained subset of the model for a patient DataFrame or a condition code.

    The subset contains the `cohort` patients, each `dependant` row that references them, every
    required `parent` row, and the full code lists. Other patients are excluded, so their messages
    have the sender set to null and are flagged `cleared`. Returns a report of the included rows,
    each with its `reason`.
    """
    db = Database.open(spark, source)
    is_condition_code = isinstance(cohort, str)

    def run_job(folder: Location) -> Database:
        cohort_df = condition_cohort(db, cohort) if is_condition_code else cohort
        patients = db.stored("patient").withColumn("patient_id", col("id"))
        patients = restrict(patients, "patient_id", cohort_df).drop("patient_id")
        with Scratch(spark) as scratch:
            cohort_tables = {
                "patient": scratch.keep(patients.selectExpr("*", "'cohort' AS reason"))
            }
            for layer in reversed(parents_first()):
                names = [
                    t.name
                    for t in layer
                    if t.name not in cohort_tables
                    and _is_cohort_table(t.name, cohort_tables)
                ]
                tasks = [
                    partial(scratch.keep, _select_cohort_rows(db, name, cohort_tables))
                    for name in names
                ]
                cohort_tables.update(zip(names, run_in_parallel(spark, tasks)))
            cohort_tables["message"] = _clear_non_cohort_senders(
                db, cohort_tables["message"]
            )
            (folder / "report").publish(_build_cohort_report(cohort_tables))

            tables = {
                name: literal_table(spark, [], table.schema)
                for name, table in TABLES.items()
            }
            tables |= cohort_tables | {
                name: db.stored(name) for name in (*CODE_LISTS, VALUE_SET)
            }
            tasks = [
                partial(write_table, folder, name, df) for name, df in tables.items()
            ]
            # The subset is not backed by any extracts, so it cannot expose other source data.
            return Database(folder, loaded=db.loaded).after(
                *run_in_parallel(spark, tasks)
            )

    cohort_key = cohort if is_condition_code else fingerprint(cohort)
    folder = run_once(db, output, "extract_cohort_model", run_job, cohort=cohort_key)
    register_all(Database.open(spark, folder.path))
    return (folder / "report").read()


def _is_cohort_table(name: str, kept: Mapping[str, DataFrame]) -> bool:
    is_parent = any(child.name in kept for child, _ in references_to(name))
    return name in PATIENT_COLUMNS or (is_parent and name not in CODE_LISTS)


def _select_cohort_rows(
    db: Database, name: str, kept: Mapping[str, DataFrame]
) -> DataFrame:
    """Select rows that reference the cohort or are referenced by `kept` rows, with a `reason`."""
    df, reason_columns = db.stored(name), []
    if column := PATIENT_COLUMNS.get(name):
        cohort_ids = kept["patient"].selectExpr(
            f"id AS {column}", "'dependant' AS by_patient"
        )
        df = df.join(cohort_ids, column, "left")
        reason_columns.append("by_patient")
    if children := [
        (t.name, field.name) for t, field in references_to(name) if t.name in kept
    ]:
        referenced_ids = union_all(
            kept[child].select(column).toDF("id") for child, column in children
        )
        parent_ids = referenced_ids.distinct().selectExpr("id", "'parent' AS by_child")
        df = df.join(parent_ids, "id", "left")
        reason_columns.append("by_child")
    df = df.select(*TABLES[name].columns, coalesce(*reason_columns).alias("reason"))
    return db.without_copies(name, df.filter("reason IS NOT NULL"))


def _clear_non_cohort_senders(db: Database, messages: DataFrame) -> DataFrame:
    patients = db.stored("patient").selectExpr(
        "id AS sender_patient_id", "true AS is_patient"
    )
    return (
        messages.join(patients, "sender_patient_id", "left")
        .withColumn("cleared", expr("is_patient IS TRUE AND reason = 'parent'"))
        .withColumn("sender_patient_id", expr("IF(cleared, NULL, sender_patient_id)"))
    )


def _build_cohort_report(kept: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            *build_row_locator(TABLES[name]),
            "reason",
            "cleared" if name == "message" else "false AS cleared",
        )
        for name, df in kept.items()
    )
