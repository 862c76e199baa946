"""Apply the inserts and deletes from the feed's committed lots in submission order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, expr, isnull, lit, when

from carefold.feed.lifetimes import RowLifecycles
from carefold.feed.requests import ALL_KINDS, INSERTS
from carefold.feed.validation import validate
from carefold.jobs.runner import Output, run_once, write_table
from carefold.jobs.transactions import mark_requests_processed, classify_transactions
from carefold.model import TABLES, OnDelete, references_to
from carefold.operators.frames import union_all
from carefold.operators.joins import hint_shuffle_join
from carefold.plans.adhoc import register_all
from carefold.session import run_in_parallel
from carefold.sources.database import Change, Database, Source
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch

_COUNTERS = ("n_rows", "n_dependent", "n_cleared")


def apply_committed_lots(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply all fully valid lots as if their requests ran sequentially in ascending id order.

    Lookups see earlier inserts but not deleted rows, deleted keys can be reused, and deletes also
    affect newly inserted rows. Each table is still written only once. Returns each request's
    `outcome` (refused, unmatched, skipped or applied) with counts of rows inserted or deleted,
    dependent rows affected, and foreign keys set to null. Rejected lots are written to `refused/`.
    All requests are marked as processed, so downstream jobs skip them.
    """
    db = Database.open(spark, source)

    def run_job(folder: Location) -> Database:
        committed = (
            db.after(classify_transactions(db, folder))
            .feed()
            .withColumnRenamed("id", "request_id")
        )
        with Scratch(spark) as scratch:
            parsed = validate(db, committed, ALL_KINDS).drop("corps", "faults")
            lifecycles = RowLifecycles(
                db, scratch.keep(parsed, partition_by="cible"), scratch
            )
            child_tables = (
                table.name for table, _ in references_to(*lifecycles.deaths)
            )
            affected_tables = {*lifecycles.added, *lifecycles.deaths, *child_tables}
            max_new_ids = _get_max_new_ids(lifecycles)
            tasks = [
                partial(
                    _write_final_table,
                    db,
                    folder,
                    lifecycles,
                    name,
                    max_new_ids.get(name),
                )
                for name in affected_tables
            ]
            changes, events = zip(*run_in_parallel(spark, tasks))
            (folder / "outcomes").publish(
                _build_request_outcomes(
                    folder, committed, lifecycles, union_all(events)
                )
            )
        processed_ids = (folder / "outcomes").read("request_id bigint")
        return mark_requests_processed(db, db.after(*changes), processed_ids, folder)

    folder = run_once(db, output, "apply_committed_lots", run_job)
    register_all(Database.open(spark, folder.path))
    return (folder / "outcomes").read()


def _get_max_new_ids(lives: RowLifecycles) -> dict[str, int]:
    """Return the maximum newly assigned id for each table with inserted rows."""
    new_ids = union_all(
        lives.added[name].selectExpr(f"'{name}' AS name", "id") for name in INSERTS
    )
    return dict(new_ids.groupBy("name").max("id").collect())


def _write_final_table(
    db: Database, folder: Location, lives: RowLifecycles, name: str, issued: int | None
) -> tuple[Change, DataFrame]:
    """Write a table's final state and return its `Change` and each request's row-level events."""
    table, df, events, last_ids = TABLES[name], db.stored(name), [], {}
    if (inserted := lives.added.get(name)) is not None:
        df = df.union(inserted.select(*table.columns))
        events.append(
            inserted.select(
                "request_id", lit("n_dependent" if table.owner else "n_rows")
            )
        )
    if not table.owner:
        last_ids[name] = db.last_id(name) if issued is None else issued

    # Map each key column to the table it references and the counter a delete there increments.
    delete_rules = {"id": (name, "n_rows")} if name in lives.deaths else {}
    for field in table.references:
        if field.parent in lives.deaths:
            sets_null = field.on_delete is OnDelete.CLEAR
            delete_rules[field.name] = (
                field.parent,
                "n_cleared" if sets_null else "n_dependent",
            )
    for column, (parent, _) in delete_rules.items():
        df = df.join(
            lives.deaths[parent].toDF(column, f"{column}_died"), column, "left"
        )
    deleted_by_columns = [
        f"{column}_died"
        for column, (_, counter) in delete_rules.items()
        if counter != "n_cleared"
    ]
    df = df.withColumn(
        "died", array_min(array(lit(None).cast("bigint"), *deleted_by_columns))
    )

    stack_args = ", ".join(
        f"{column}_died, '{counter}'" for column, (_, counter) in delete_rules.items()
    )
    candidate_events = df.selectExpr(
        *table.locator,
        "died",
        f"stack({len(delete_rules)}, {stack_args}) AS (turn, counter)",
    )
    applied_events = db.without_copies(
        name, candidate_events.filter("turn <= coalesce(died, turn)")
    )
    events.append(applied_events.select("turn", "counter"))
    events = union_all(event_df.toDF("request_id", "counter") for event_df in events)

    set_null_exprs = {
        column: when(isnull(f"{column}_died"), col(column)) for column in delete_rules
    }
    written = write_table(
        folder, name, df.filter("died IS NULL").withColumns(set_null_exprs)
    ).written
    return Change(written, last_ids), events


def _build_request_outcomes(
    folder: Location, committed: DataFrame, lives: RowLifecycles, events: DataFrame
) -> DataFrame:
    matched = union_all(lives.matched).selectExpr("*", "'n_matched' AS counter")
    totals = events.union(matched).groupBy("request_id")
    totals = totals.agg(*(expr(f"count_if(counter = '{c}') AS {c}") for c in _COUNTERS))
    rejected = (
        (folder / "refused").read("id bigint, lot_id bigint").selectExpr("*", "true")
    )
    outcome_expr = """CASE WHEN is_refused THEN 'refused' WHEN n_rows IS NULL THEN 'unmatched'
                      WHEN n_rows = 0 THEN 'skipped' ELSE 'applied' END AS outcome"""
    return (
        committed.selectExpr("request_id", "lot_id", "false AS is_refused")
        .union(rejected)
        .join(hint_shuffle_join(totals), "request_id", "left")
        .selectExpr("request_id", "lot_id", outcome_expr, *_COUNTERS)
        .fillna(0, list(_COUNTERS))
    )
