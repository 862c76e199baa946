"""Convert requests to table rows by validating them and resolving business keys to ids."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from carefold.feed.requests import DELETES, INSERTS, LOOKUP_SOURCES, RequestKind
from carefold.feed.validation import VALID_CONDITION, validate
from carefold.model import TABLES
from carefold.operators.frames import restrict, union_all
from carefold.operators.joins import hint_shuffle_join
from carefold.operators.ordered import row_number, with_window_measures
from carefold.operators.skew import prepare_for_skew_join
from carefold.session import run_in_parallel
from carefold.sources.database import Database
from carefold.sources.literals import literal_table
from carefold.sources.scratch import Scratch

INVALID_REQUEST_SCHEMA = "corps string, faults array<string>"
UNMATCHED_LOOKUP_SCHEMA = "member string, value string, in_list boolean"


@dataclass(frozen=True)
class ClassifiedRequests:
    """Insert requests of one kind, split by outcome. Every DataFrame includes `request_id`.

    Attributes:
        valid: Requests that passed validation, with their JSON members as columns.
        invalid: Rejected request bodies and their validation errors in `faults`.
        unmatched: One row per `member` and `value` with no lookup match. If `in_list` is true,
            the request was still processed without that person.
        candidates: Rows for the target table, before id assignment and key conflict checks.
        listed: For each list member, one row with the `id` of each matched person.
    """

    valid: DataFrame
    invalid: DataFrame
    unmatched: DataFrame
    candidates: DataFrame
    listed: Mapping[str, DataFrame]


def filter_requests_by_kind(feed: DataFrame, kind: RequestKind) -> DataFrame:
    """Filter a batch or streaming feed to one request kind, without deduplicating."""
    return (
        feed.filter(kind.test)
        .withColumnRenamed("id", "request_id")
        .drop("lot_id", "recu_le")
    )


def _get_lookup_rows(db: Database, member: str) -> DataFrame:
    """Return the stored rows that `member` can reference, as `value` and `id` columns."""
    table, column = LOOKUP_SOURCES[member]
    lookup_df = db.stored(table).filter(f"{column} IS NOT NULL")
    return lookup_df.selectExpr(f"{column} AS value", "id")


def take_in(
    db: Database, kind: RequestKind, requests: DataFrame, scratch: Scratch
) -> ClassifiedRequests:
    """Validate deduplicated insert requests, parsing each body once, and resolve parent ids."""
    validated_df = validate(db, requests, [kind]).drop("verbe", "cible")
    validated_df = scratch.keep(
        validated_df.withColumn("corps", expr(f"IF({VALID_CONDITION}, NULL, corps)"))
    )
    valid_df = validated_df.filter(VALID_CONDITION)
    candidates = build_table_rows(_matches(db, kind, valid_df), kind)
    if kind.lookups and TABLES[kind.table].natural_keys:
        # Materialize to avoid repeating the lookups: keyed and unkeyed rows are read separately.
        candidates = scratch.keep(candidates)
    return ClassifiedRequests(
        valid=valid_df,
        invalid=validated_df.filter(f"NOT {VALID_CONDITION}").select(
            "request_id", "corps", "faults"
        ),
        unmatched=_find_unmatched_values(db, {kind.table: valid_df}).drop("cible"),
        candidates=candidates,
        listed={
            member: _get_member_values(valid_df, kind, member)
            .join(_get_lookup_rows(db, member), "value")
            .drop("value")
            for member in kind.lists
        },
    )


def classify_requests_by_table(
    db: Database, requests: Mapping[str, DataFrame], scratch: Scratch
) -> dict[str, ClassifiedRequests]:
    """Run `take_in` for each table in parallel, finding unmatched values in one shared pass."""
    tasks = [
        partial(take_in, db, INSERTS[name], df, scratch)
        for name, df in requests.items()
    ]
    results = dict(zip(requests, run_in_parallel(db.spark, tasks)))
    lookup_requests = {
        name: result.valid for name, result in results.items() if INSERTS[name].lookups
    }
    if len(lookup_requests) > 1:
        unmatched_df = scratch.keep(
            _find_unmatched_values(db, lookup_requests), partition_by="cible"
        )
        for name in lookup_requests:
            table_unmatched_df = unmatched_df.filter(col("cible") == name).drop("cible")
            results[name] = replace(results[name], unmatched=table_unmatched_df)
    return results


def _get_member_values(
    requests: DataFrame, kind: RequestKind, member: str
) -> DataFrame:
    """Return one row per request and distinct non-null `value` of `member`."""
    value_sql = f"explode(array_distinct({member}))" if member in kind.lists else member
    return requests.selectExpr("request_id", f"{value_sql} AS value").filter(
        "value IS NOT NULL"
    )


def _matches(db: Database, kind: RequestKind, requests: DataFrame) -> DataFrame:
    """Join requests to their parents, returning one row per combination of matches.

    The join key may be skewed on either side, and Spark can split skewed partitions on both sides
    only for inner joins. Omitted members therefore match a null placeholder row instead of being
    preserved by an outer join.
    """
    df = requests
    null_parent = literal_table(db.spark, [(None, None)], "value string, id bigint")
    for member, column in kind.lookups.items():
        parents = _get_lookup_rows(db, member)
        if kind.lowest_match:
            parents = parents.groupBy("value").min("id")
        parents = parents.union(null_parent).toDF("value", column)
        parents = db.broadcast_if_small(parents, LOOKUP_SOURCES[member][0])
        df = df.join(parents, expr(f"{member} <=> value")).drop("value")
    return df


def _find_unmatched_values(
    db: Database, requests: Mapping[str, DataFrame]
) -> DataFrame:
    """Return unmatched lookup values, with the target table in `cible`.

    Each parent table is joined only once.
    """
    values_by_parent = defaultdict(list)
    keys_by_parent = {}
    for name, df in requests.items():
        kind = INSERTS[name]
        for member in [*kind.lookups, *kind.lists]:
            parent = LOOKUP_SOURCES[member]
            in_list = member in kind.lists
            metadata = {
                "cible": lit(name),
                "member": lit(member),
                "in_list": lit(in_list),
            }
            values_by_parent[parent].append(
                _get_member_values(df, kind, member).withColumns(metadata)
            )
            keys_by_parent[parent] = _get_lookup_rows(db, member).select("value")

    unmatched_dfs = [
        literal_table(
            db.spark, [], f"cible string, request_id bigint, {UNMATCHED_LOOKUP_SCHEMA}"
        )
    ]
    for parent, value_dfs in values_by_parent.items():
        parent_keys = prepare_for_skew_join(
            keys_by_parent[parent].distinct(), "value"
        ).withColumn("is_known", lit(True))
        # Use a left join and filter, because Spark would repeat an anti join for each union branch.
        joined_df = union_all(value_dfs).join(parent_keys, "value", "left")
        unmatched_dfs.append(joined_df.filter("is_known IS NULL").drop("is_known"))
    return union_all(unmatched_dfs)


def build_table_rows(df: DataFrame, kind: RequestKind) -> DataFrame:
    """Project requests onto the target schema. Defaults use the request's send time as `now`."""
    df = df.withColumns({"now": col("emis_le"), **kind.derive()})
    input_columns = set(df.columns)
    select_exprs = [
        f"cast(coalesce({f.name if f.name in input_columns else 'NULL'}, {f.default or 'NULL'})"
        f" AS {f.type}) AS {f.name}"
        for f in TABLES[kind.table].fields
        if f.name != "id"
    ]
    return df.selectExpr("request_id", *select_exprs)


def build_list_rows(
    people: DataFrame, parents: DataFrame, table_name: str
) -> DataFrame:
    """Build junction table rows linking each request's `people` to each of its `parents`.

    Both inputs have `request_id` and `id`. A placeholder identifier can match a large share of all
    people, so each list is numbered in chunks and never collected into a single array.
    """
    table = TABLES[table_name]
    (person_column,) = set(table.columns) - set(table.locator)
    return (
        with_window_measures(people, ["request_id"], ["id"], {"place": row_number()})
        .selectExpr("request_id", f"id AS {person_column}", "int(place) AS pos")
        .join(
            hint_shuffle_join(
                parents.selectExpr("request_id", f"id AS {table.row_id}")
            ),
            "request_id",
        )
    )


def find_rows_to_delete(db: Database, table_name: str) -> DataFrame:
    """Return the stored rows of a table that match a valid delete request."""
    kind = DELETES[table_name]
    (member,) = kind.lookups
    _, column = LOOKUP_SOURCES[member]
    requests = validate(db, filter_requests_by_kind(db.feed(), kind), [kind]).filter(
        VALID_CONDITION
    )
    return restrict(db.stored(table_name), column, requests.select(member))
