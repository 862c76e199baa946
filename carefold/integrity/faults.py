"""Row validation against the model's constraints, shared by the checks and the enforcing jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from carefold.functions.json_text import is_valid_json
from carefold.model import CODE_LISTS, Table
from carefold.operators.frames import first_per_key, matching_condition_names, union_all
from carefold.operators.joins import hint_shuffle_join
from carefold.plans.lookups import lookup_by_id, labels
from carefold.sources.database import Database


def build_row_locator(table: Table) -> list[str]:
    """Build SQL for the columns that identify a row in a report: `table_name`, `row_id` and `pos`."""
    position = "pos" if table.owner else "0"
    return [
        f"'{table.name}' AS table_name",
        f"{table.row_id} AS row_id",
        f"{position} AS pos",
    ]


def build_violation_checks(table: Table) -> dict[str, Column]:
    """Map each row-level constraint to a condition that is true when a row violates it."""
    checks = {}
    for field in table.fields:
        if field.required:
            checks[f"not_null:{field.name}"] = isnull(field.name)
        if field.allowed:
            checks[f"enum:{field.name}"] = ~col(field.name).isin(*field.allowed)
        if field.holds_json:
            checks[f"json:{field.name}"] = ~is_valid_json(field.name)
    return checks | {
        f"check:{name}": expr(f"NOT ({sql})") for name, sql in table.checks.items()
    }


def find_invalid_rows(
    db: Database,
    table: Table,
    df: DataFrame,
    extra_checks: Mapping[str, Column] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of `df` that violate a constraint of `table`, with their `broken_rules`.

    Foreign keys are checked against the parents in `db`. If `columns` is given, other columns are
    pruned before the parent joins. Key conflicts are not violations: `skip_conflicts` drops them.
    """
    columns = columns or df.columns
    checks = {**(extra_checks or {}), **build_violation_checks(table)}
    flagged_df = df.withColumns(
        {f"_breaks_{i}": condition for i, condition in enumerate(checks.values())}
    )
    checks = {rule: col(f"_breaks_{i}") for i, rule in enumerate(checks)}
    for field in table.references:
        match_column = f"_has_{field.name}"
        parent_keys_df = get_parent_keys(db, field.parent).selectExpr(
            f"key AS {field.name}", f"1 AS {match_column}"
        )
        flagged_df = flagged_df.join(parent_keys_df, field.name, "left")
        checks[f"foreign_key:{field.name}"] = isnotnull(field.name) & isnull(
            match_column
        )
    invalid_df = flagged_df.filter(reduce(or_, checks.values()))
    return invalid_df.select(
        *columns, matching_condition_names(checks).alias("broken_rules")
    )


def get_parent_keys(db: Database, table_name: str) -> DataFrame:
    """Return the distinct `key` values a foreign key may reference, excluding unlabelled codes."""
    if table_name in CODE_LISTS:
        return labels(db, table_name, "key", "libelle").drop("libelle")
    return lookup_by_id(db, table_name, "key")


def skip_conflicts(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate valid rows by unique key, keeping the first, and drop keys in `existing_df`.

    `order_by` must have no ties. A valid row has at most one natural key set, so each key is
    deduplicated independently. Rows that no key applies to bypass the shuffle.
    """
    if not table.natural_keys:
        return df
    result_dfs = []
    if any(
        k.where or not all(table[c].required for c in k.columns)
        for k in table.natural_keys
    ):
        result_dfs.append(
            df.filter(" AND ".join(f"NOT ({k.applies})" for k in table.natural_keys))
        )
    for key in table.natural_keys:
        deduplicated_df = first_per_key(df.filter(key.applies), key.columns, order_by)
        if existing_df is not None:
            existing_keys_df = (
                existing_df.filter(key.applies).select(*key.columns).distinct()
            )
            deduplicated_df = deduplicated_df.join(
                hint_shuffle_join(existing_keys_df), list(key.columns), "left_anti"
            )
        result_dfs.append(deduplicated_df)
    return union_all(result_dfs)
