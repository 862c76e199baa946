"""Constraint violation reports for stored rows, one per constraint type, across all tables."""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carefold.integrity.faults import build_row_locator, build_violation_checks
from carefold.model import (
    CODE_LISTS,
    TABLES,
    VALUE_SET,
    Field,
    Table,
    Unique,
    references_to,
)
from carefold.operators.frames import union_all
from carefold.operators.skew import join_group_summary
from carefold.plans.lookups import known_codes
from carefold.session import run_in_parallel
from carefold.sources.database import Database, Source
from carefold.sources.scratch import materialize

# Tables where no unique key prevents a rerun load from inserting duplicate rows.
REPLAYABLE_TABLES = (
    "cercle_de_soin",
    "rendez_vous",
    "document",
    "analyse_resultat",
    "alerte",
)


def _find_rule_violations(
    db: Database, table: Table, rule: str, *columns: str
) -> DataFrame:
    """Return the locator and `columns` of rows that violate a `build_violation_checks` rule."""
    violations_df = db.stored(table.name).filter(build_violation_checks(table)[rule])
    return db.without_copies(
        table.name, violations_df.selectExpr(*build_row_locator(table), *columns)
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Report every null in a required column. The scan skips row groups without nulls."""
    db = Database.open(spark, source)

    def find_null_violations(table: Table) -> DataFrame:
        required_columns = [field.name for field in table.fields if field.required]
        null_names_sql = ", ".join(
            f"IF({column} IS NULL, '{column}', NULL)" for column in required_columns
        )
        violations_df = (
            db.stored(table.name)
            .filter(" OR ".join(f"{column} IS NULL" for column in required_columns))
            .selectExpr(
                *build_row_locator(table),
                f"explode(array_compact(array({null_names_sql}))) AS column_name",
            )
        )
        return db.without_copies(table.name, violations_df)

    return union_all(map(find_null_violations, TABLES.values()))


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report primary key values shared by multiple source rows, including exact duplicates."""
    db = Database.open(spark, source)
    # Count tables with the same key types together, in one shuffle of just the key columns.
    key_dfs_by_types = defaultdict(list)
    for name, table in TABLES.items():
        key_exprs = [
            f"{column} AS part_{i}" for i, column in enumerate(table.primary_key)
        ]
        key_types = tuple(table[column].type for column in table.primary_key)
        key_dfs_by_types[key_types].append(
            db.stored(name).selectExpr(f"'{name}' AS table_name", *key_exprs)
        )

    def find_duplicate_keys(keys_df: DataFrame) -> DataFrame:
        key_text_sql = f"concat_ws('/', {', '.join(f'string({part})' for part in keys_df.columns[1:])})"
        duplicates_df = (
            keys_df.dropna().groupBy(*keys_df.columns).count().filter("count > 1")
        )
        return duplicates_df.selectExpr(
            "table_name", f"{key_text_sql} AS key_text", "count AS n_rows"
        )

    return union_all(
        find_duplicate_keys(union_all(key_dfs)) for key_dfs in key_dfs_by_types.values()
    )


def _find_duplicate_key_rows(db: Database, table: Table, key: Unique) -> DataFrame:
    """Return rows that share a unique key, with each key's lowest row id and row count."""
    keyed_df = db.stored(table.name).filter(key.applies)
    keyed_df = keyed_df.selectExpr(
        f"'{key.name}' AS rule", *build_row_locator(table), *key.columns
    )
    agg_exprs = ["min(row_id) AS first_id", "count(*) AS n_rows"]
    duplicates_df = join_group_summary(
        keyed_df, key.columns, agg_exprs, ["row_id", "pos"], "n_rows > 1"
    )
    return duplicates_df.drop(*key.columns)


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows that share a natural key, such as a health number, with the key's lowest id."""
    db = Database.open(spark, source)
    duplicate_dfs = [
        _find_duplicate_key_rows(db, t, k)
        for t in TABLES.values()
        for k in t.unique
        if not k.where
    ]
    return union_all(duplicate_dfs).select("table_name", "row_id", "first_id", "n_rows")


def check_partial_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate open posts per practitioner and facility, and duplicate message recipients."""
    db = Database.open(spark, source)
    duplicate_dfs = [
        _find_duplicate_key_rows(db, t, k)
        for t in TABLES.values()
        for k in t.unique
        if k.where
    ]
    return union_all(duplicate_dfs).select("rule", "row_id", "pos", "n_rows")


def references(db: Database, *parents: str) -> DataFrame:
    """Return all non-null foreign keys to `parents`, including duplicates, in one scan per table.

    Each result row has the row locator, `column_name`, `parent`, and either the referenced `code`
    or the referenced `id`.
    """

    def build_unpivot_expr(field: Field) -> str:
        code_expr, id_expr = (
            (field.name, "NULL") if field.parent in CODE_LISTS else ("NULL", field.name)
        )
        return f"""struct('{field.name}' AS column_name, '{field.parent}' AS parent,
                          string({code_expr}) AS code, bigint({id_expr}) AS id)"""

    exprs_by_table = defaultdict(list)
    for table, field in references_to(*parents):
        exprs_by_table[table.name].append(build_unpivot_expr(field))
    return union_all(
        db.stored(name).selectExpr(
            *build_row_locator(TABLES[name]), f"inline(array({', '.join(exprs)}))"
        )
        for name, exprs in exprs_by_table.items()
    ).filter("code IS NOT NULL OR id IS NOT NULL")


def _is_reference_guaranteed(db: Database, parent: str) -> bool:
    """Return whether `parent` and all references to it are unpacked from the same extract rows."""
    children = [table.name for table, _ in references_to(parent)]
    return parent in ("rendez_vous", "msg_thread", "message") and db.is_unchanged(
        parent, *children
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report orphaned foreign keys. Invalid parents still match, so violations don't cascade."""
    db = Database.open(spark, source)
    parents = [
        name
        for name in TABLES
        if name not in CODE_LISTS
        and references_to(name)
        and not _is_reference_guaranteed(db, name)
    ]
    codes_df = known_codes(db, CODE_LISTS).selectExpr(
        "liste AS parent", "code", "true AS found"
    )
    ids_df = union_all(
        db.stored(n).selectExpr(f"'{n}' AS parent", "id", "true AS found")
        for n in parents
    )
    orphans_df = references(db, *CODE_LISTS, *parents)
    # Match codes first, which needs no shuffle. Spark would repeat an anti-join for every table.
    for lookup_df, key in ((codes_df, "code"), (ids_df, "id")):
        orphans_df = (
            orphans_df.join(lookup_df, ["parent", key], "left")
            .filter("found IS NULL")
            .drop("found")
        )
    missing_value_expr = "coalesce(code, string(id)) AS missing_value"
    return orphans_df.selectExpr(
        "table_name", "row_id", "pos", "column_name", missing_value_expr
    ).distinct()


def check_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Report posts and memberships with end < start, and appointments with end <= start."""
    db = Database.open(spark, source)
    tables = [table for table in TABLES.values() if "period" in table.checks]
    return union_all(
        _find_rule_violations(db, table, "check:period") for table in tables
    ).drop("pos")


def check_enums(spark: SparkSession, source: Source) -> DataFrame:
    """Report sender roles, recipient roles and alert types outside their allowed values."""
    db = Database.open(spark, source)
    return union_all(
        _find_rule_violations(
            db, table, f"enum:{field.name}", f"{field.name} AS bad_value"
        )
        for table in TABLES.values()
        for field in table.fields
        if field.allowed
    )


def check_one_target(spark: SparkSession, source: Source) -> DataFrame:
    """Report recipients that don't reference exactly one person, of the type given by their role."""
    table = TABLES["message_destinataire"]
    recipients_df = Database.open(spark, source).stored(table.name)
    return recipients_df.filter(f"NOT ({table.checks['one_target']})").drop("lu")


def check_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Report alerts with a malformed JSON payload, which a JSON column would have rejected."""
    db = Database.open(spark, source)
    malformed_df = _find_rule_violations(
        db, TABLES["alerte"], "json:payload_json", "payload_json"
    )
    return malformed_df.selectExpr("row_id AS alert_id", "payload_json")


def check_value_set(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each practitioner's profession is authorised. This is not a constraint."""
    db = Database.open(spark, source)
    authorised_df = db.stored(VALUE_SET).selectExpr(
        "code AS profession_code", "true AS listed"
    )
    return (
        db.stored("professionnel")
        .join(
            db.broadcast_if_small(authorised_df.distinct(), VALUE_SET),
            "profession_code",
            "left",
        )
        .selectExpr("id", "rpps", "profession_code", "listed IS NOT NULL AS authorised")
    )


def find_replayed_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows that duplicate an earlier row in every column except id, with that row's id.

    Only row hashes are shuffled at first. Rows that share a hash are then compared in full.
    """
    db = Database.open(spark, source)

    def find_duplicates(name: str) -> DataFrame:
        stored_df = db.with_lists(name)
        content_exprs = [
            (
                f"coalesce({column}, array()) AS {column}"
                if dtype.startswith("array")
                else column
            )
            for column, dtype in stored_df.dtypes
            if column != "id"
        ]
        content_df = stored_df.selectExpr(
            "id", f"struct({', '.join(content_exprs)}) AS content"
        )
        grouped_by_hash = content_df.groupBy(expr("xxhash64(content) AS repeated"))
        duplicate_hashes_df = grouped_by_hash.agg(
            expr("min(id) < max(id) AS is_shared")
        ).filter("is_shared")
        candidates_df = content_df.join(
            materialize(duplicate_hashes_df),
            expr("xxhash64(content) = repeated"),
            "semi",
        )
        candidates_df = materialize(db.without_copies(name, candidates_df))
        with_first_id_df = join_group_summary(
            candidates_df, ["content"], ["min(id) AS first_id"], ["id"]
        )
        return with_first_id_df.filter("id > first_id").selectExpr(
            f"'{name}' AS table_name", "id AS row_id", "first_id"
        )

    return union_all(
        run_in_parallel(
            spark, [partial(find_duplicates, name) for name in REPLAYABLE_TABLES]
        )
    )
