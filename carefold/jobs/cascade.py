"""Delete rows from any table, applying the ON DELETE actions of the model's foreign keys."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from carefold.integrity.checks import references
from carefold.integrity.faults import build_row_locator
from carefold.jobs.runner import (
    Output,
    JobRejectedError,
    fingerprint,
    run_once,
    write_table,
)
from carefold.model import TABLES, OnDelete, Table, parents_first, references_to
from carefold.operators.frames import restrict, union_all
from carefold.session import run_in_parallel
from carefold.sources.database import Change, Database, Source
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch, materialize

EFFECTS_SCHEMA = "table_name string, row_id bigint, pos int, effect string"


def delete_rows(
    spark: SparkSession,
    source: Source,
    keys: Mapping[str, DataFrame],
    output: Output = None,
) -> DataFrame:
    """Delete the rows matching each table's ids or codes in `keys`, and return the effects.

    An attendance is identified by its appointment and person, and a recipient by its message and
    its `pos`, `pro_id` or `patient_id`. All rows matching a key are deleted, including duplicates.

    If a code is still in use, `JobRejectedError` is raised with the referencing rows and nothing
    is written.
    """
    db = Database.open(spark, source)
    rows_to_delete = {
        name: _filter_by_keys(db.stored(name), TABLES[name], keys_df)
        for name, keys_df in keys.items()
    }
    key_fingerprints = {name: fingerprint(keys_df) for name, keys_df in keys.items()}
    return read_delete_effects(
        run_delete(db, output, "delete_rows", rows_to_delete, keys=key_fingerprints)
    )


def run_delete(
    db: Database,
    output: Output,
    job: str,
    rows_to_delete: Mapping[str, DataFrame],
    **parameters,
) -> Location:
    """Run a job that deletes the stored rows matching each table's keys in `rows_to_delete`.

    Rewrites every affected table and records each deleted or cleared row under `effects/`.
    """

    def execute(folder: Location) -> Database:
        with Scratch(db.spark) as scratch:
            tasks = [
                partial(_materialize_deleted_keys, scratch, TABLES[name], rows)
                for name, rows in rows_to_delete.items()
            ]
            deleted_keys = dict(zip(rows_to_delete, run_in_parallel(db.spark, tasks)))
            _raise_if_code_in_use(db, deleted_keys)
            return _write_affected_tables(
                db, folder, _propagate_deletes(db, deleted_keys, scratch)
            )

    return run_once(db, output, job, execute, **parameters)


def read_delete_effects(folder: Location) -> DataFrame:
    """Read the rows affected by the delete in `folder`, with their `effect`: deleted or cleared."""
    return (folder / "effects").read(EFFECTS_SCHEMA)


def _filter_by_keys(rows: DataFrame, table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose primary or unique key appears in `keys_df`."""
    if len(table.primary_key) == 1:
        return restrict(rows, table.key, keys_df)
    candidate_keys = [table.primary_key, *(key.columns for key in table.unique)]
    join_keys = [
        list(key) for key in candidate_keys if set(key) <= set(keys_df.columns)
    ]
    if not join_keys:
        raise ValueError(
            f"Rows of {table.name} are named by one of the keys {candidate_keys}."
        )
    if join_keys[0] == list(table.primary_key):
        join_keys = join_keys[:1]
    return union_all(
        rows.join(keys_df.select(*key), key, "left_semi") for key in join_keys
    )


def _get_key_columns(table: Table) -> list[str]:
    return table.locator if table.owner else [table.key]


def _materialize_deleted_keys(
    scratch: Scratch, table: Table, rows: DataFrame
) -> DataFrame:
    """Materialize the distinct keys of deleted rows. Small key sets avoid child table shuffles."""
    return scratch.keep(rows.select(*_get_key_columns(table)).distinct())


def _raise_if_code_in_use(db: Database, deleted_keys: Mapping[str, DataFrame]) -> None:
    restricted_tables = {
        field.parent
        for _, field in references_to(*deleted_keys)
        if field.on_delete is OnDelete.RESTRICT
    }
    if not restricted_tables:
        return
    keys = union_all(
        deleted_keys[name].selectExpr(f"'{name}' AS parent", "code")
        for name in restricted_tables
    )
    referencing_rows = references(db, *restricted_tables).join(
        keys, ["parent", "code"], "left_semi"
    )
    if not referencing_rows.isEmpty():
        referencing_rows = (
            referencing_rows.drop("id").withColumnRenamed("code", "key").distinct()
        )
        raise JobRejectedError(
            "A code is in use, so nothing was deleted.", materialize(referencing_rows)
        )


def _propagate_deletes(
    db: Database, deleted_keys: Mapping[str, DataFrame], scratch: Scratch
) -> dict[str, DataFrame]:
    """Cascade deletes, parents first, and return each visited table with an `effect` column."""
    deleted_keys, marked_tables = dict(deleted_keys), {}
    for table in chain.from_iterable(parents_first()):
        delete_rules = [
            ([field.name], field.parent, field.on_delete)
            for field in table.references
            if field.parent in deleted_keys and field.on_delete is not OnDelete.RESTRICT
        ]
        has_cascade = any(action is OnDelete.CASCADE for _, _, action in delete_rules)
        if table.name in deleted_keys:
            delete_rules.append((_get_key_columns(table), table.name, OnDelete.CASCADE))
        if delete_rules:
            marked_tables[table.name] = _mark_delete_effects(
                db.stored(table.name), delete_rules, deleted_keys
            )
        if has_cascade and references_to(table.name):
            deleted_rows = marked_tables[table.name].filter("effect = 'deleted'")
            deleted_keys[table.name] = _materialize_deleted_keys(
                scratch, table, deleted_rows
            )
    return marked_tables


def _mark_delete_effects(
    rows: DataFrame,
    delete_rules: Sequence[tuple[list[str], str, OnDelete]],
    deleted_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Null out CLEAR foreign keys to deleted parents, and add `effect` (null if unaffected)."""
    select_exprs = {column: column for column in rows.columns}
    flags_by_action = {OnDelete.CASCADE: ["false"], OnDelete.CLEAR: ["false"]}
    for columns, parent, action in delete_rules:
        deleted_flag = f"_{parent}_is_gone"
        parent_keys = (
            deleted_keys[parent]
            .toDF(*columns)
            .selectExpr("*", f"true AS {deleted_flag}")
        )
        rows = rows.join(parent_keys, columns, "left")
        flags_by_action[action].append(deleted_flag)
        if action is OnDelete.CLEAR:
            select_exprs |= {
                column: f"IF({deleted_flag}, NULL, {column}) AS {column}"
                for column in columns
            }
    is_deleted, is_cleared = (" OR ".join(flags) for flags in flags_by_action.values())
    effect_expr = f"CASE WHEN {is_deleted} THEN 'deleted' WHEN {is_cleared} THEN 'cleared' END AS effect"
    return rows.selectExpr(*select_exprs.values(), effect_expr)


def _write_affected_tables(
    db: Database, folder: Location, marked_tables: Mapping[str, DataFrame]
) -> Database:
    def get_table_effects(name: str) -> DataFrame:
        affected_rows = marked_tables[name].filter("effect IS NOT NULL")
        return db.without_copies(
            name, affected_rows.selectExpr(*build_row_locator(TABLES[name]), "effect")
        )

    (folder / "effects").publish(union_all(map(get_table_effects, marked_tables)))
    # Rewrite only tables with affected rows. Record their max affected ids so ids are never reused.
    max_ids = dict(
        read_delete_effects(folder).groupBy("table_name").max("row_id").collect()
    )
    last_ids_change = Change(
        last_ids={
            name: max_id for name, max_id in max_ids.items() if not TABLES[name].owner
        }
    )
    tasks = [
        partial(
            write_table,
            folder,
            name,
            marked_tables[name].filter("effect IS DISTINCT FROM 'deleted'"),
        )
        for name in max_ids
    ]
    return db.after(last_ids_change, *run_in_parallel(db.spark, tasks))
