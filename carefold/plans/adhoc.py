"""Read-only SQL over the model tables and views."""

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from carefold.model import TABLES
from carefold.operators.frames import count_rows
from carefold.plans.views import VIEWS, register_view
from carefold.session import run_in_parallel
from carefold.sources.database import Database, Source

Arguments = Mapping[str, object] | Sequence[object] | None

LAB_ACTIVITY_REPORT = """
SELECT labo_nom, type_analyse_libelle,
       count(*) AS n_results,
       count(DISTINCT patient_id) AS n_patients,
       max(date_resultat) AS last_date
FROM v_analyse_resultat
WHERE date_resultat >= :since
GROUP BY labo_nom, type_analyse_libelle;
"""

# Temp views are session-scoped, so other threads must not replace them while a query is resolved.
_NAMING = RLock()


class NotASelectError(ValueError):
    """Raised before execution when the SQL text is not a SELECT statement."""


def register_all(db: Database, names: Collection[str] = (*VIEWS, *TABLES)) -> None:
    """Create or replace temp views for `names`, by default all 26 tables and five views.

    If the source lacks an extract, the temp views that depend on it are left undefined.
    """

    def register(name: str) -> None:
        required_tables = (
            [VIEWS[name].base, *VIEWS[name].parents] if name in VIEWS else [name]
        )
        if not all(map(db.has, required_tables)):
            db.spark.catalog.dropTempView(name)
        elif name in VIEWS:
            register_view(db, name)
        else:
            db.table(name).selectExpr(
                *TABLES[name].visible_columns
            ).createOrReplaceTempView(name)

    with _NAMING:
        run_in_parallel(db.spark, [partial(register, name) for name in names])


def select(
    spark: SparkSession, source: Source, text: str, args: Arguments = None
) -> DataFrame:
    """Run a single Spark SQL SELECT, with `args` bound to its `:name` or `?` parameter markers.

    Spark executes commands eagerly, so the first keyword is checked beforehand; its parser then
    rejects a second statement. This guards against mistakes and is not a security boundary:
    a SELECT can read whatever the session can. SQL errors propagate to the caller.
    """
    first_keyword = re.match(r"\w*", (text or "").lstrip()).group()
    if first_keyword.lower() != "select":
        raise NotASelectError("Only a statement that starts with SELECT is accepted.")
    # Open only the tables the query references, unless it builds names dynamically with IDENTIFIER.
    tokens = set(re.findall(r"\w+", text.lower()))
    referenced_names = [
        name for name in (*VIEWS, *TABLES) if tokens & {name, "identifier"}
    ]
    with _NAMING:
        register_all(Database.open(spark, source), referenced_names)
        return spark.sql(
            text, dict(args) if isinstance(args, Mapping) else list(args or ())
        )


def sql_select_report(
    spark: SparkSession, source: Source, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Count results and patients by laboratory name and analysis type since a date, using SQL."""
    return select(spark, source, LAB_ACTIVITY_REPORT, {"since": since})


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows visible to SQL queries in each model table."""
    db = Database.open(spark, source)
    key_dfs = {
        name: db.stored(name).selectExpr(*table.locator)
        for name, table in TABLES.items()
    }
    deduplicated = {
        name: {"n_rows": db.without_copies(name, df)} for name, df in key_dfs.items()
    }
    return count_rows(deduplicated, "table_name")
