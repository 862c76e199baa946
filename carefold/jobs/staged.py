"""Apply staged insert statements to all 26 tables in a single run."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from carefold.feed.statements import validate_staged_rows, read_staged_rows
from carefold.jobs.appending import assign_list_positions
from carefold.jobs.runner import Output, run_once, write_table
from carefold.model import TABLES
from carefold.operators.numbering import number_rows
from carefold.plans.adhoc import register_all
from carefold.session import run_in_parallel
from carefold.sources.database import Change, Database, Source
from carefold.sources.extracts import STAGING, get_extract_name
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch


def insert_staged_rows(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply the staged statements in order, each as an `INSERT ... ON CONFLICT DO NOTHING`.

    Values are cast from strings, and omitted columns use their defaults. Rows with a key conflict
    are skipped. Any other violation, including a missing parent, rejects the whole statement,
    which is written to `refused/` with the `reasons`. Returns each staged row's outcome and, for
    inserted rows, the two columns with defaults (`created_at` and `lu`). See `insert_rows` to do
    the same for a single query result.
    """
    db = Database.open(spark, source)

    def run_job(folder: Location) -> Database:
        with Scratch(spark) as scratch:
            rows = scratch.keep(read_staged_rows(db.extract(STAGING)))
            rows_by_table = rows.filter(col("cible").isin(*TABLES)).groupBy("cible")
            max_explicit_ids = dict(rows_by_table.max("named_id").collect())
            inserted, violations = validate_staged_rows(
                db, rows, max_explicit_ids, scratch
            )
            inserted = scratch.keep(inserted)
            _write_outcomes(folder, rows, inserted, violations)

            values = rows.drop(
                "emis_le", "valeurs", "statement", "faults", "key", "parents"
            )
            added = values.join(inserted, "staged_id")
            order_by = ["cible", "instruction_id", "staged_id"]
            added = number_rows(
                added, order_by, "_order", scratch, partition_by="cible"
            )
            spans = (
                added.groupBy("cible").agg(F.min("_order"), F.max("_order")).collect()
            )
            last_ids = _last_ids(
                db, [span.cible for span in spans if not TABLES[span.cible].owner]
            )
            max_used_ids = {
                name: max(last_id, max_explicit_ids[name] or 0)
                for name, last_id in last_ids.items()
            }
            tasks = [
                partial(_append_to_table, db, folder, added, span, max_used_ids)
                for span in spans
            ]
            return db.after(*run_in_parallel(spark, tasks))

    folder = run_once(db, output, "insert_staged_rows", run_job)
    register_all(Database.open(spark, folder.path))
    return (folder / "outcomes").read()


def _write_outcomes(
    folder: Location, rows: DataFrame, inserted: DataFrame, violations: DataFrame
) -> None:
    def build_inserted_value_expr(column: str) -> str:
        tables = ", ".join(
            f"'{name}'" for name, table in TABLES.items() if column in table.columns
        )
        return f"IF(is_inserted AND cible IN ({tables}), {column}, NULL) AS {column}"

    rejected_statements = violations.selectExpr(
        "statement", "true AS is_refused"
    ).distinct()
    reasons = violations.groupBy("staged_id").agg(
        expr("sort_array(collect_set(reason)) AS reasons")
    )
    flagged_rows = rows.join(rejected_statements, "statement", "left")
    id_columns = ("staged_id", "instruction_id", "cible")
    rejected_rows = flagged_rows.filter("is_refused").select(
        *id_columns, "emis_le", "valeurs"
    )
    (folder / "refused").publish(rejected_rows.join(reasons, "staged_id", "left"))

    outcome_expr = "IF(is_refused, 'refused', IF(is_inserted, 'inserted', 'skipped'))"
    flagged_rows = flagged_rows.join(
        inserted.selectExpr("*", "true AS is_inserted"), "staged_id", "left"
    )
    value_exprs = map(build_inserted_value_expr, ("created_at", "lu"))
    (folder / "outcomes").publish(
        flagged_rows.selectExpr(*id_columns, f"{outcome_expr} AS outcome", *value_exprs)
    )


def _last_ids(db: Database, names: Sequence[str]) -> dict[str, int]:
    """Return each table's last id, querying once for tables that share an extract's id sequence."""
    sequence_by_table = {
        name: (
            get_extract_name(name)
            if db.is_unchanged(name) and name not in db.last_ids
            else name
        )
        for name in names
    }
    tasks = {
        sequence: partial(db.last_id, name)
        for name, sequence in sequence_by_table.items()
    }
    last_id_by_sequence = dict(zip(tasks, run_in_parallel(db.spark, tasks.values())))
    return {
        name: last_id_by_sequence[sequence]
        for name, sequence in sequence_by_table.items()
    }


def _append_to_table(
    db: Database,
    folder: Location,
    added: DataFrame,
    span: Row,
    taken: Mapping[str, int],
) -> Change:
    """Append the numbered rows in `span` to their table, generating ids above `taken[name]`."""
    name, first_row_number, last_row_number = span
    table = TABLES[name]
    new_rows = added.filter(col("cible") == name)
    last_ids = {}
    if table.owner:
        new_rows = assign_list_positions(db, table, new_rows)
    else:
        id_offset = taken[name] + 1 - first_row_number
        new_rows = new_rows.withColumn(
            table.row_id, coalesce("named_id", col("_order") + id_offset)
        )
        last_ids[name] = last_row_number + id_offset
    combined = db.stored(name).union(new_rows.select(*table.columns))
    return Change(write_table(folder, name, combined).written, last_ids)
