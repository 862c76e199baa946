"""Shared lookup tables for joins: labels, names and cohorts.

Code lists and conditions are broadcast after a size check. People and facility tables never get a
broadcast hint: Spark shuffles them when they are large and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carefold.operators.frames import union_all
from carefold.sources.database import Database
from carefold.sources.extracts import TERMINOLOGY

HAS_LABEL = "code IS NOT NULL AND libelle IS NOT NULL"


def labels(db: Database, code_list: str, code_col: str, label_col: str) -> DataFrame:
    """Return each labeled code in a list with its first label, as `code_col` and `label_col`."""
    entries = db.stored(code_list)
    if code_list not in db.loaded:
        first_label = expr("min_by(libelle, source_id) AS libelle")
        entries = entries.filter(HAS_LABEL).groupBy("code").agg(first_label)
    return db.broadcast_if_small(
        entries.select("code", "libelle").toDF(code_col, label_col), code_list
    )


def code_entries(db: Database, code_lists: Sequence[str]) -> DataFrame:
    """Union the entries of several code lists, with the list name in the `liste` column."""
    if db.is_unchanged(*code_lists):
        entries = db.extract(TERMINOLOGY).filter(col("liste").isin(*code_lists))
        return entries.selectExpr("liste", "code", "libelle", "id AS source_id")
    return union_all(
        db.stored(name).selectExpr(f"'{name}' AS liste", "*") for name in code_lists
    )


def known_codes(db: Database, code_lists: Sequence[str]) -> DataFrame:
    """Return the distinct (`liste`, `code`) pairs that have a label."""
    codes = (
        code_entries(db, code_lists)
        .filter(HAS_LABEL)
        .select("liste", "code")
        .distinct()
    )
    return db.broadcast_if_small(codes, *code_lists)


def lookup_by_id(db: Database, table: str, key: str, **columns: str) -> DataFrame:
    """Build a lookup table with `id` renamed to `key`. `columns` maps aliases to expressions."""
    select_exprs = [f"{expression} AS {name}" for name, expression in columns.items()]
    return db.broadcast_if_small(
        db.stored(table).selectExpr(f"id AS {key}", *select_exprs), table
    )


def with_label(
    rows: DataFrame, db: Database, code_col: str, code_list: str, label_col: str
) -> DataFrame:
    """Add the label for `code_col` as `label_col`, dropping rows with a null or unknown code."""
    return rows.join(labels(db, code_list, code_col, label_col), code_col).select(
        *rows.columns, label_col
    )


def with_parent(
    rows: DataFrame, db: Database, key: str, table: str, how: str, **columns: str
) -> DataFrame:
    """Join the parent `table` on foreign key `key` and append `columns` to the existing columns."""
    return rows.join(lookup_by_id(db, table, key, **columns), key, how).select(
        *rows.columns, *columns
    )


def condition_cohort(db: Database, code: str) -> DataFrame:
    """Return the distinct IDs of patients with current or past care for a condition code."""
    conditions = lookup_by_id(db, "pathologie", "pathologie_id", code="code").filter(
        col("code") == code
    )
    memberships = db.stored("cercle_de_soin").join(
        conditions, "pathologie_id", "left_semi"
    )
    return memberships.filter("patient_id IS NOT NULL").select("patient_id").distinct()
