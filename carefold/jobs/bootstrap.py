"""Initial load of raw extracts into 26 tables that satisfy all constraints."""

from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from carefold.integrity.faults import (
    find_invalid_rows,
    build_row_locator,
    skip_conflicts,
)
from carefold.jobs.runner import (
    Output,
    JobRejectedError,
    fingerprint,
    run_once,
    get_table_location,
    get_tables_root,
)
from carefold.model import CODE_LISTS, TABLES, VALUE_SET, parents_first
from carefold.operators.frames import union_all
from carefold.operators.numbering import number_rows
from carefold.plans.adhoc import register_all
from carefold.plans.lookups import code_entries
from carefold.session import run_in_parallel
from carefold.sources import extracts
from carefold.sources.database import Change, Database, Source
from carefold.sources.literals import literal_table
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch

# The most common filter columns of each large table. Clustering by them lets a lookup for one
# person or facility skip most row groups, much like an index.
LOOKUP_ORDER = {
    "structure": ["entite_juridique_id", "id"],
    "professionnel": ["id"],
    "situation_exercice": ["professionnel_id", "structure_id", "id"],
    "patient": ["id"],
    "cercle_de_soin": ["patient_id", "professionnel_id", "id"],
    "rendez_vous": ["structure_id", "date_heure_debut", "id"],
    "document": ["patient_id", "created_at", "id"],
    "message": ["thread_id", "created_at", "id"],
    "analyse_resultat": ["patient_id", "date_resultat", "id"],
    "alerte": ["cible_pro_id", "lu", "id"],
}

# Validated on ids, foreign keys and violation flags only, to keep long text out of the parent joins.
WITH_LONG_TEXTS = frozenset({"analyse_resultat", "alerte", "document", "message"})


class TableLoadResult(NamedTuple):
    """The database change and row counts from loading one table."""

    change: Change
    n_rejected: int
    n_loaded: int


def bootstrap_load(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    strict: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Load all tables, register them for querying by name, and return per-table load counts.

    Rows that violate a constraint, or whose parent wasn't loaded, are quarantined under
    `rejected/` with their violations. Rows that share a key are deduplicated, keeping the first.
    With `strict`, any rejected row raises `JobRejectedError` and no table is written. With
    `clustered`, tables are sorted by their `LOOKUP_ORDER`, at the cost of an extra shuffle.
    """
    raw_db = Database.open(spark, source)

    def run_job(folder: Location) -> Database:
        inputs = {name: raw_db.stored(name) for name in TABLES}
        tables = get_tables_root(folder)
        # A strict load writes to a hidden staging folder, renamed only if no rows were rejected.
        with (
            tables.draft() if strict and not tables.exists() else nullcontext(tables)
        ) as write_location:
            load_tables = partial(
                _load_tables, raw_db, inputs, folder, write_location, clustered
            )
            steps = [load_tables, partial(_collect_input_stats, inputs)]
            (loaded_db, outcomes), (n_read, last_ids_change) = run_in_parallel(
                spark, steps
            )
            if strict:
                _raise_on_rejected_rows(folder, outcomes)
        (folder / "report").publish(_build_load_report(spark, n_read, outcomes))
        final_paths_change = Change(
            written={name: get_table_location(folder, name).path for name in TABLES}
        )
        return loaded_db.after(final_paths_change, last_ids_change)

    folder = run_once(
        raw_db, output, "bootstrap_load", run_job, strict=strict, clustered=clustered
    )
    register_all(Database.open(spark, folder.path))
    return (folder / "report").read()


def load_code_lists(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    entries: DataFrame | Sequence[tuple[str, str | None, str | None]] | None = None,
) -> DataFrame:
    """Load and return the nine code lists and the value set, keeping the first entry per code.

    Extra `entries` are ordered after the source's, so they add codes but never overwrite a label.
    Pass (list, code, label) tuples or a DataFrame with the `nomenclature` extract's schema.
    """
    raw_db = Database.open(spark, source)
    table_names = [*CODE_LISTS, VALUE_SET]
    if entries is not None and not isinstance(entries, DataFrame):
        indexed_entries = [(index, *entry) for index, entry in enumerate(entries)]
        entries = literal_table(
            spark, indexed_entries, extracts.SCHEMAS[extracts.TERMINOLOGY]
        )

    def run_job(folder: Location) -> Database:
        inputs = {name: raw_db.stored(name) for name in table_names}
        with Scratch(spark) as scratch:
            if entries is not None:
                extra_entries_df = number_rows(
                    entries,
                    ["id"],
                    "id",
                    scratch,
                    max(map(raw_db.last_id, table_names)),
                )
                inputs = {
                    n: df.union(extracts.unpack_table(extra_entries_df, n))
                    for n, df in inputs.items()
                }
            return _load_tables(raw_db, inputs, folder, get_tables_root(folder))[0]

    entries_fingerprint = None if entries is None else fingerprint(entries)
    folder = run_once(
        raw_db, output, "load_code_lists", run_job, entries=entries_fingerprint
    )
    loaded_db = Database.open(spark, folder.path)
    value_set_df = code_entries(loaded_db, [VALUE_SET])
    return code_entries(loaded_db, CODE_LISTS).unionByName(
        value_set_df, allowMissingColumns=True
    )


def read_rejected_rows(folder: Location, name: str) -> DataFrame:
    """Read a table's rows rejected by the load in `folder`, with occurrence counts and violations."""
    schema = f"{TABLES[name].schema}, n_copies bigint, broken_rules array<string>"
    return (folder / "rejected" / name).read(schema)


def _load_tables(
    db: Database,
    inputs: Mapping[str, DataFrame],
    folder: Location,
    tables: Location,
    clustered: bool = False,
) -> tuple[Database, dict[str, TableLoadResult]]:
    """Load the tables in `inputs` in dependency order, in parallel within each layer."""
    outcomes = {}
    for layer in parents_first():
        table_names = [table.name for table in layer if table.name in inputs]
        steps = [
            partial(_load_table, db, n, inputs[n], folder, tables / n, clustered)
            for n in table_names
        ]
        outcomes.update(zip(table_names, run_in_parallel(db.spark, steps)))
        db = db.after(*(outcomes[name].change for name in table_names))
    return db, outcomes


def _load_table(
    db: Database,
    name: str,
    rows: DataFrame,
    folder: Location,
    target: Location,
    clustered: bool,
) -> TableLoadResult:
    """Load one table. Invalid rows are found first; they are few, so the anti-join is cheap."""
    table = TABLES[name]

    def write_rejected_rows(invalid_df: DataFrame) -> int:
        rejected_df = invalid_df.selectExpr("*", "1L AS n_copies")
        if db.has_copies(name):
            rejected_df = invalid_df.groupBy(*invalid_df.columns).agg(
                expr("count(*) AS n_copies")
            )
        rejected_df = rejected_df.selectExpr(*table.columns, "n_copies", "broken_rules")
        return (folder / "rejected" / name).publish_and_count(
            rejected_df, weight="n_copies"
        )

    def write_valid_rows(invalid_df: DataFrame | None) -> int:
        valid_df = (
            rows
            if invalid_df is None
            else rows.join(invalid_df, table.locator, "left_anti")
        )
        deduplicated_df = skip_conflicts(
            table, db.without_copies(name, valid_df), table.locator
        )
        if clustered and name in LOOKUP_ORDER:
            deduplicated_df = deduplicated_df.orderBy(*LOOKUP_ORDER[name])
        return target.publish_and_count(deduplicated_df.selectExpr(*table.columns))

    if name in WITH_LONG_TEXTS:
        with Scratch(db.spark) as scratch:
            violations_df = find_invalid_rows(db, table, rows, columns=table.locator)
            violations_df = scratch.keep(db.without_copies(name, violations_df))
            steps = [
                partial(write_rejected_rows, rows.join(violations_df, table.locator)),
                partial(write_valid_rows, violations_df),
            ]
            n_rejected, n_loaded = run_in_parallel(db.spark, steps)
    else:
        n_rejected = write_rejected_rows(find_invalid_rows(db, table, rows))
        n_loaded = write_valid_rows(
            read_rejected_rows(folder, name) if n_rejected else None
        )
    return TableLoadResult(
        Change({name: target.path}, loaded=frozenset([name])), n_rejected, n_loaded
    )


def _raise_on_rejected_rows(
    folder: Location, outcomes: Mapping[str, TableLoadResult]
) -> None:
    rejected_counts = {
        name: outcome.n_rejected
        for name, outcome in outcomes.items()
        if outcome.n_rejected
    }
    if rejected_counts:
        rejected_df = union_all(
            read_rejected_rows(folder, name).selectExpr(
                *build_row_locator(TABLES[name]), "broken_rules"
            )
            for name in rejected_counts
        )
        raise JobRejectedError(
            f"{sum(rejected_counts.values())} rows break a rule, so nothing was loaded.",
            rejected_df,
        )


def _collect_input_stats(inputs: Mapping[str, DataFrame]) -> tuple[Counter, Change]:
    """Collect the row count and maximum id of each input table.

    The ids of rejected rows stay reserved, since those rows may be corrected and loaded later.
    """
    ids_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{TABLES[name].row_id} AS id")
        for name, df in inputs.items()
    )
    stats = ids_df.groupBy("table_name").agg(count("*"), F.max("id")).collect()
    last_ids = {name: last_id for name, _, last_id in stats if not TABLES[name].owner}
    return Counter({name: row_count for name, row_count, _ in stats}), Change(
        last_ids=last_ids
    )


def _build_load_report(
    spark: SparkSession, n_read: Counter, outcomes: Mapping[str, TableLoadResult]
) -> DataFrame:
    rows = [
        (name, n_read[name], n_rejected, n_read[name] - n_rejected - n_loaded, n_loaded)
        for name, (_, n_rejected, n_loaded) in outcomes.items()
    ]
    counts_schema = (
        "n_read bigint, n_rejected bigint, n_skipped bigint, n_loaded bigint"
    )
    return literal_table(spark, rows, f"table_name string, {counts_schema}")
