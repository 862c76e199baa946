"""Generic table inserts with defaults, constraint checks, conflict skipping and id generation."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from carefold.integrity.faults import (
    find_invalid_rows,
    build_violation_checks,
    skip_conflicts,
)
from carefold.jobs.runner import (
    Output,
    JobRejectedError,
    fingerprint,
    run_once,
    get_job_start_time,
    write_table,
)
from carefold.model import TABLES, Table
from carefold.operators.joins import hint_shuffle_join
from carefold.operators.numbering import number_rows
from carefold.operators.ordered import row_number, with_window_measures
from carefold.operators.skew import prepare_for_skew_join
from carefold.plans.adhoc import register_all
from carefold.session import run_in_parallel
from carefold.sources.database import Change, Database, Source
from carefold.sources.literals import literal_table
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch, materialize


def get_inserted_location(folder: Location, name: str) -> Location:
    """Return the location of the rows a job inserted into a table, with their lineage columns."""
    return folder / "inserted" / name


def append_to_table(
    db: Database, folder: Location, name: str, added: DataFrame
) -> list[Change]:
    """Write the `added` rows, rewrite the table with them appended, and record the highest id."""
    table = TABLES[name]

    def write_full_table() -> Change:
        return write_table(
            folder, name, db.stored(name).union(added.selectExpr(*table.columns))
        )

    def write_inserted_rows() -> Change:
        last_id = _write_new_rows(get_inserted_location(folder, name), table, added)
        return Change(last_ids={} if last_id is None else {name: last_id})

    return run_in_parallel(db.spark, [write_inserted_rows, write_full_table])


def _write_new_rows(target: Location, table: Table, added: DataFrame) -> int | None:
    """Write new rows and return the max id observed during the write, or None for list tables."""
    if table.owner:
        target.publish(added)
        return None
    max_id_expr = F.max(table.row_id).alias("last_id")
    observation = Observation()
    if target.exists():
        return added.agg(max_id_expr).first()[0]
    target.publish(added.observe(observation, max_id_expr))
    return observation.get["last_id"]


def insert_rows(
    spark: SparkSession,
    source: Source,
    name: str,
    rows: DataFrame | Sequence[Mapping[str, object]],
    output: Output = None,
    order: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Insert a DataFrame or literal rows into any table and return the inserted rows.

    Equivalent to `INSERT ... ON CONFLICT DO NOTHING`. Values are cast to the column types, and
    omitted columns get their default or null. A row is skipped if its key conflicts with an
    existing row or an earlier one in `order`. Any other constraint violation raises
    `JobRejectedError` and nothing is written. Literal rows keep their input order; DataFrame rows
    are ordered by value by default. Time defaults use `now`, falling back to the job start time.
    The table is then re-registered, so queries by name include the new rows.
    """
    db = Database.open(spark, source)
    table = TABLES[name]
    if not isinstance(rows, DataFrame):
        rows, order = _literal_rows(spark, rows), ["_entry"]
    generated_column = table.locator[-1]
    if (
        unexpected_columns := set(rows.columns)
        - set(order)
        - (set(table.columns) - {generated_column})
    ):
        raise ValueError(
            f"Table {name} takes no values for {sorted(unexpected_columns)}."
        )

    def run_job(folder: Location) -> Database:
        with Scratch(spark) as scratch:
            conformed_df = _conform_to_schema(
                table, rows, order, now or get_job_start_time(folder)
            )
            batch_df = scratch.keep(conformed_df)
            is_invalid = reduce(
                or_, build_violation_checks(table).values(), col("_miscast")
            ).eqNullSafe(True)
            new_rows_df = skip_conflicts(
                table, batch_df.filter(~is_invalid), ["_order"], db.stored(name)
            )
            new_rows_df = (
                scratch.keep(new_rows_df) if table.natural_keys else new_rows_df
            )
            # Skipped rows are exempt from foreign key checks, but not from row-level checks.
            to_validate_df = new_rows_df.unionByName(batch_df.filter(is_invalid))
            invalid_df = find_invalid_rows(
                db, table, to_validate_df, {"type": col("_miscast")}
            )
            if not invalid_df.isEmpty():
                rejected_df = materialize(
                    invalid_df.drop(generated_column, "_order", "_miscast")
                )
                raise JobRejectedError(
                    f"Some rows break a rule of {name}, so none was added.", rejected_df
                )
            return db.after(
                *append_to_table(
                    db,
                    folder,
                    name,
                    _assign_ids_or_positions(db, table, new_rows_df, scratch),
                )
            )

    folder = run_once(
        db, output, "insert_rows", run_job, table=name, rows=fingerprint(rows)
    )
    register_all(Database.open(spark, folder.path), [name])
    return get_inserted_location(folder, name).read()


def _literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame of string columns from literal rows, to be cast like any other input."""
    columns = list(rows[0]) if rows else []
    if any(row.keys() != set(columns) for row in rows):
        raise ValueError("All literal rows must name the same columns.")
    indexed_rows = [(index, *map(row.get, columns)) for index, row in enumerate(rows)]
    schema = ", ".join(["_entry bigint", *(f"`{column}` string" for column in columns)])
    return literal_table(spark, indexed_rows, schema)


def _conform_to_schema(
    table: Table, df: DataFrame, order: Sequence[str], now: datetime
) -> DataFrame:
    """Apply the table's defaults and types, adding sort key `_order` and failed-cast flag `_miscast`."""
    value_exprs = {f.name: f.default or "NULL" for f in table.fields}
    value_exprs |= {column: column for column in df.columns}
    # Placeholder until the id or position is assigned.
    value_exprs[table.locator[-1]] = "0"
    cast_exprs = {
        f.name: f"try_cast({value_exprs[f.name]} AS {f.type})" for f in table.fields
    }
    cast_failed_sql = " OR ".join(
        f"({value_exprs[c]} IS NOT NULL AND {sql} IS NULL)"
        for c, sql in cast_exprs.items()
    )
    return df.withColumn("now", lit(now)).selectExpr(
        *(f"{sql} AS {column}" for column, sql in cast_exprs.items()),
        f"struct({', '.join(dict.fromkeys([*order, *df.columns]))}) AS _order",
        f"{cast_failed_sql} AS _miscast",
    )


def _assign_ids_or_positions(
    db: Database, table: Table, df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign rows the table's next ids, or the next positions in their parent row's list."""
    if table.owner:
        return assign_list_positions(db, table, df)
    df = number_rows(df, ["_order"], table.row_id, scratch, db.last_id(table.name))
    return df.select(*table.columns)


def assign_list_positions(db: Database, table: Table, df: DataFrame) -> DataFrame:
    """Assign attendees or recipients the next positions in their parent row's list, by `_order`."""
    max_positions_df = (
        db.stored(table.name).groupBy(table.row_id).agg(expr("max(pos) AS n"))
    )
    return (
        with_window_measures(df, [table.row_id], ["_order"], {"place": row_number()})
        .join(
            hint_shuffle_join(prepare_for_skew_join(max_positions_df, table.row_id)),
            table.row_id,
            "left",
        )
        .withColumn("pos", expr("int(coalesce(n, 0) + place)"))
        .select(*table.columns)
    )
