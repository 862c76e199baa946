"""Parse staged insert statements and validate them as if they ran sequentially.

A statement may depend on earlier ones, either for a parent row or for a key that makes one of its
rows an ignorable duplicate. Accepting a statement never invalidates another, so the accepted set is
computed by fixed-point iteration: start with the statements that have no dependencies, then add
those whose dependencies are satisfied until the set stops growing.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    col,
    explode,
    expr,
    lit,
    size,
    when,
)

from carefold.feed.validation import TYPE_PARSERS
from carefold.integrity.faults import get_parent_keys, build_violation_checks
from carefold.model import TABLES, Table
from carefold.operators.frames import (
    first_per_key,
    matching_condition_names,
    restrict,
    union_all,
)
from carefold.operators.joins import hint_shuffle_join
from carefold.operators.skew import prepare_for_skew_join
from carefold.sources.database import Database
from carefold.sources.literals import literal_table
from carefold.sources.scratch import Scratch

# Statements may set explicit ids for these tables so that later statements can reference the rows.
EXPLICIT_ID_TABLES = ("rendez_vous", "msg_thread", "message")

_GENERATED_COLUMNS = ("id", "source_id", "pos")
_FIELDS = {
    field.name: field
    for table in TABLES.values()
    for field in table.fields
    if field.name == "id" or field.name not in _GENERATED_COLUMNS
}


def read_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Add every model column, with casts and defaults applied, plus validation metadata.

    The metadata is the row's `statement`, its row-level violations (`faults`), its explicit id
    (`named_id`), and its serialized unique key (`key`) and foreign keys (`parents`). An id that
    has not been assigned yet is set to 0.
    """
    statement_times = staged_df.groupBy("instruction_id", "cible").agg(
        expr("min(emis_le) AS now")
    )
    df = staged_df.join(
        prepare_for_skew_join(statement_times, "instruction_id"),
        ["instruction_id", "cible"],
    ).selectExpr(
        "id AS staged_id",
        "* EXCEPT (id)",
        "struct(instruction_id, cible) AS statement",
        "coalesce(valeurs.colonne, array()) AS names",
    )
    raw_exprs = (
        f"get(valeurs.valeur, int(array_position(names, '{c}')) - 1) AS {c}"
        for c in _FIELDS
    )
    df = df.selectExpr("*", f"struct({', '.join(raw_exprs)}) AS given")
    df = df.withColumns({column: _value_or_default(column) for column in _FIELDS})
    df = df.withColumn("named_id", expr("IF(array_contains(names, 'id'), id, NULL)"))

    def dispatch_by_table(
        build_expr: Callable[[Table], Column], default: Column
    ) -> Column:
        cases = when(~col("cible").isin(*TABLES), default)
        for name, table in TABLES.items():
            cases = cases.when(col("cible") == name, build_expr(table))
        return cases

    return df.withColumns(
        {
            "faults": dispatch_by_table(
                _build_violations_column, lit(["unknown_table"])
            ),
            "key": dispatch_by_table(
                lambda table: array_max(_build_row_keys(table, "named_id")), lit(None)
            ),
            "parents": dispatch_by_table(_build_parent_references, lit(None)),
        }
    ).drop("now", "names", "given")


def validate_staged_rows(
    db: Database, df: DataFrame, table_names: Collection[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Validate parsed staged rows that target the tables in `table_names`.

    Returns two DataFrames: the `staged_id` of each row to insert, and each `reason` a row caused
    its `statement` to be rejected.
    """
    violations = scratch.keep(
        df.selectExpr("statement", "staged_id", "explode(faults) AS reason")
    )
    valid_df = df.join(
        violations.select("statement").distinct(), "statement", "left_anti"
    )
    valid_df = valid_df.select("statement", "staged_id", "key", "parents")
    deduped_df = first_per_key(
        valid_df.filter("key IS NOT NULL"), ["statement", "key"], ["staged_id"]
    )
    keyed_tables = [
        name
        for name in table_names
        if TABLES[name].natural_keys or name in EXPLICIT_ID_TABLES
    ]
    existing_keys = [
        db.stored(name).select(explode(_build_row_keys(TABLES[name], "id")))
        for name in keyed_tables
    ]
    candidates = scratch.keep(
        valid_df.filter("key IS NULL").unionByName(
            _exclude_keys(hint_shuffle_join(deduped_df), "key", existing_keys)
        )
    )

    parent_tables = {
        field.parent for name in table_names for field in TABLES[name].references
    }
    parent_keys = [
        get_parent_keys(db, name).selectExpr(_key_text(name, ["key"]))
        for name in parent_tables
    ]
    dependencies = candidates.selectExpr(
        "* EXCEPT (parents)", "inline(parents)"
    ).filter("parent IS NOT NULL")
    unmet_df = _find_unmet_dependencies(
        candidates, _exclude_keys(dependencies, "parent", parent_keys), scratch
    )

    rejected_statements = unmet_df.select("statement").distinct()
    accepted_df = candidates.drop("parents").join(
        rejected_statements, "statement", "left_anti"
    )
    # Deduplicate by key, keeping the earliest statement. Rows without a key cannot conflict.
    earliest_df = first_per_key(
        accepted_df.filter("key IS NOT NULL"), ["key"], ["statement"]
    )
    rows_to_insert = accepted_df.filter("key IS NULL").unionByName(earliest_df)
    return rows_to_insert.select("staged_id"), violations.unionByName(
        unmet_df.select(violations.columns)
    )


def _find_unmet_dependencies(
    candidates: DataFrame, dependencies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the dependencies that no earlier accepted statement satisfies."""
    (dependencies, unmet_count), previous_count = (
        scratch.keep_and_total(dependencies),
        None,
    )
    # Limit the iterations to candidate keys that appear in a dependency.
    dependency_keys = dependencies.selectExpr("stack(2, key, parent) AS key").dropna()
    statement_keys = candidates.select("statement", "key").dropna()
    statement_keys = scratch.keep(
        restrict(hint_shuffle_join(statement_keys), "key", dependency_keys)
    )
    while unmet_count and unmet_count != previous_count:
        accepted_df = statement_keys.join(
            dependencies.select("statement").distinct(), "statement", "left_anti"
        )
        first_inserts = prepare_for_skew_join(
            accepted_df.groupBy("key").agg(F.min("statement").alias("holder")), "key"
        )
        for column in ("key", "parent"):
            dependencies = dependencies.join(
                hint_shuffle_join(first_inserts.toDF(column, "holder")), column, "left"
            )
            dependencies = dependencies.filter("(holder < statement) IS NOT TRUE").drop(
                "holder"
            )
        previous_count = unmet_count
        dependencies, unmet_count = scratch.keep_and_total(dependencies)
    return dependencies


def _exclude_keys(
    df: DataFrame, column: str, key_dfs: Sequence[DataFrame]
) -> DataFrame:
    empty_df = literal_table(df.sparkSession, [], "key string")
    excluded_keys = union_all(
        key_df.toDF(column).dropna() for key_df in [empty_df, *key_dfs]
    )
    return df.join(excluded_keys.distinct(), column, "left_anti")


def _value_or_default(column: str) -> Column:
    field = _FIELDS[column]
    value = TYPE_PARSERS[field.type](f"given.{column}")
    default = "0" if column == "id" else field.default
    if default is None:
        return value
    return when(array_contains("names", column), value).otherwise(expr(default))


def _build_violations_column(table: Table) -> Column:
    allowed = [column for column in table.columns if column not in _GENERATED_COLUMNS]
    allowed += ["id"] * (table.name in EXPLICIT_ID_TABLES)
    # The intersection drops null, duplicate and disallowed column names.
    checks = {
        "column_names": size(array_intersect("names", lit(allowed))) < size("names")
    }
    for column in allowed:
        if table[column].type != "string":
            checks[f"type:{column}"] = expr(
                f"given.{column} IS NOT NULL AND {column} IS NULL"
            )
    return matching_condition_names(checks | build_violation_checks(table))


def _key_text(prefix: str, columns: Sequence[str]) -> str:
    return f"concat('{prefix}', to_json(array({', '.join(f'string({c})' for c in columns)})))"


def _build_row_keys(table: Table, id_column: str) -> Column:
    """Build an array of a row's serialized unique keys. At most one is non-null in a valid row."""
    key_exprs = ["string(NULL)"]
    for key in table.natural_keys:
        prefix = table.name if key.name == "primary_key" else f"{table.name}.{key.name}"
        key_exprs.append(f"IF({key.applies}, {_key_text(prefix, key.columns)}, NULL)")
    if table.name in EXPLICIT_ID_TABLES:
        key_exprs.append(
            f"IF({id_column} IS NULL, NULL, {_key_text(table.name, [id_column])})"
        )
    return expr(f"array({', '.join(key_exprs)})")


def _build_parent_references(table: Table) -> Column:
    reference_exprs = (
        f"struct('foreign_key:{f.name}' AS reason,"
        f" IF({f.name} IS NULL, NULL, {_key_text(f.parent, [f.name])}) AS parent)"
        for f in table.references
    )
    return expr(f"array({', '.join(reference_exprs)})")
