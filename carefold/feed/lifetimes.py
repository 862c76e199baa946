"""Compute the result of ordered inserts and deletes without replaying them sequentially.

Each row has a validity interval: `born` is the id of the request that inserts it and `died` is the
id of the request that deletes it, each null if there is no such request. A delete removes every row
with a given key, so a row's interval ends at the next delete of its key. Lookups are point-in-time:
they match only the rows that are active as of the request.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from carefold.feed.intake import build_list_rows, build_table_rows
from carefold.feed.requests import (
    ALL_KINDS,
    DELETES,
    INSERTS,
    LOOKUP_SOURCES,
    RequestKind,
    build_kind_filter,
)
from carefold.integrity.checks import references
from carefold.integrity.faults import skip_conflicts
from carefold.model import TABLES
from carefold.operators.intervals import select_non_overlapping_claims
from carefold.operators.joins import broadcast_if_small, hint_shuffle_join
from carefold.operators.numbering import MAX_ID, number_rows
from carefold.operators.ordered import last_non_null, with_window_measures
from carefold.operators.skew import prepare_for_skew_join
from carefold.session import run_in_parallel
from carefold.sources.database import Database
from carefold.sources.scratch import Scratch

# For each table, the key column used by insert lookups and the key column used by deletes.
_FOUND_BY, _DELETED_BY = (
    dict(LOOKUP_SOURCES[member] for kind in kinds.values() for member in kind.lookups)
    for kinds in (INSERTS, DELETES)
)

# Sentinel member name for an inserted row's own key, which a later delete may match.
_OWN_VALUE = "own value"


class RowLifecycles:
    """The result of applying valid, parsed `requests` in `request_id` order.

    Only terminology tables and a table's `deaths`, when small, are ever broadcast.

    Attributes:
        added: New rows per table, each with the request that inserted it.
        deaths: The `id` and `died` of the rows matched by delete requests, per table.
        matched: Insert requests whose lookups all resolved, for tables where a key conflict may
            still cause them to be skipped.
    """

    def __init__(self, db: Database, requests: DataFrame, scratch: Scratch):
        self._db = db
        self._requests = requests
        self._scratch = scratch
        self._mentions = scratch.keep(_mentions(requests), partition_by="parent")
        self._last_ids = _last_ids(db)
        self._dated: dict[str, DataFrame] = {}
        self._found: dict[str, DataFrame] = {}
        self.added: dict[str, DataFrame] = {}
        self.deaths: dict[str, DataFrame] = {}
        self.matched: list[DataFrame] = []

        lookup_only_tables = [name for name in _FOUND_BY if name not in INSERTS]
        parent_tables = [name for name in _FOUND_BY if name in INSERTS]
        child_tables = [name for name in INSERTS if name not in _FOUND_BY]
        for tables in (lookup_only_tables, parent_tables, child_tables):
            run_in_parallel(db.spark, [partial(self._settle, name) for name in tables])

    def _settle(self, table_name: str) -> None:
        if table_name in _FOUND_BY:
            self._dated[table_name] = self._stored(table_name)
        if table_name in INSERTS:
            self._insert(INSERTS[table_name])
        if table_name in _FOUND_BY:
            self._look_up(table_name)

    def _insert(self, kind: RequestKind) -> None:
        table_name, order_by = kind.table, kind.row_order
        candidates = self._candidates(kind)
        if table_name in DELETES:
            next_deletes = self._mentions.filter(
                f"member = '{_OWN_VALUE}' AND parent = '{table_name}'"
            )
            next_deletes = hint_shuffle_join(next_deletes.select("request_id", "died"))
            candidates = candidates.join(next_deletes, "request_id", "left")
        if TABLES[table_name].natural_keys:
            candidates = self._scratch.keep(candidates)
            self.matched.append(candidates.select("request_id"))

        if table_name in DELETES:
            new_rows = self._while_key_is_free(table_name, candidates)
        else:
            # These keys consist of parent ids, which are never reused after a delete.
            new_rows = skip_conflicts(
                TABLES[table_name], candidates, order_by, self._db.stored(table_name)
            )
        self.added[table_name] = number_rows(
            new_rows, order_by, "id", self._scratch, self._last_ids[table_name]
        )

        for member, list_table in kind.lists.items():
            list_rows = build_list_rows(
                self._matches(kind, member), self.added[table_name], list_table
            )
            self.added[list_table] = self._scratch.keep(list_rows)

    def _candidates(self, kind: RequestKind) -> DataFrame:
        member_names = (member.name for member in kind.members)
        df = self._requests.filter(kind.test).select(
            "request_id", "emis_le", *member_names
        )
        for member, column in kind.lookups.items():
            matches = self._matches(kind, member)
            matches = (
                matches.groupBy("request_id").min("id")
                if kind.lowest_match
                else matches
            )
            df = df.join(
                hint_shuffle_join(matches.toDF("request_id", column)),
                "request_id",
                "left",
            )
            df = df.filter(f"{member} IS NULL OR {column} IS NOT NULL")
        return build_table_rows(df, kind)

    def _matches(self, kind: RequestKind, member: str) -> DataFrame:
        matches = self._found[LOOKUP_SOURCES[member][0]].filter(
            f"cible = '{kind.table}'"
        )
        return matches.filter(f"member = '{member}'").select("request_id", "id")

    def _while_key_is_free(self, table_name: str, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose unique key conflicts with no active row at insert time.

        `candidates` must include the `died` column.
        """
        (key,) = TABLES[table_name].natural_keys
        existing_keys = (
            self._dated[table_name].filter(key.applies).groupBy(*key.columns)
        )
        existing_keys = existing_keys.agg(
            expr("max(died) AS freed"), expr("count(died) < count(*) AS held")
        )
        eligible_df = (
            candidates.filter(key.applies)
            .join(
                hint_shuffle_join(prepare_for_skew_join(existing_keys, key.columns[0])),
                list(key.columns),
                "left",
            )
            .filter("held IS NULL OR (NOT held AND request_id > freed)")
        )
        accepted_df = select_non_overlapping_claims(
            eligible_df, key.columns, "request_id", "died", self._scratch
        )
        keyed_df = candidates.join(hint_shuffle_join(accepted_df), "request_id")
        return candidates.filter(f"NOT ({key.applies})").unionByName(keyed_df)

    def _stored(self, table_name: str) -> DataFrame:
        """Return a parent table's stored rows with their lookup and key columns, plus `died`."""
        if table_name not in DELETES:
            return self._db.stored(table_name).selectExpr("*", "bigint(NULL) AS died")
        delete_key = _DELETED_BY[table_name]
        deletes = self._mentions.filter(
            f"parent = '{table_name}' AND died = request_id"
        )
        first_deletes = deletes.groupBy("value").min("died").toDF(delete_key, "died")
        df = self._db.stored(table_name).join(
            hint_shuffle_join(prepare_for_skew_join(first_deletes, delete_key)),
            delete_key,
            "left",
        )
        (key,) = TABLES[table_name].natural_keys
        required_columns = dict.fromkeys(
            ["id", _FOUND_BY[table_name], *key.columns, "died"]
        )
        return self._scratch.keep(df.select(*required_columns))

    def _look_up(self, table_name: str) -> None:
        """Resolve all lookups against a table whose validity intervals are final."""
        columns = (f"{_FOUND_BY[table_name]} AS held", "id", "died")
        intervals = self._dated[table_name].selectExpr(*columns, "bigint(NULL) AS born")
        if table_name in self.added:
            intervals = intervals.union(
                self.added[table_name].selectExpr(*columns, "request_id")
            )
        lookups = self._mentions.filter(
            f"parent = '{table_name}' AND member != '{_OWN_VALUE}' AND died IS DISTINCT FROM request_id"
        ).withColumnRenamed("died", "next_delete")
        # Where possible, equi-join on the next delete to exclude other versions of the same key.
        join_on_version = _FOUND_BY[table_name] == _DELETED_BY.get(table_name)
        not_deleted = (
            "next_delete <=> died"
            if join_on_version
            else "(died < request_id) IS NOT TRUE"
        )
        join_condition = (
            f"value = held AND {not_deleted} AND (born > request_id) IS NOT TRUE"
        )
        matches = hint_shuffle_join(lookups).join(
            self._db.broadcast_if_small(intervals, table_name), expr(join_condition)
        )
        matches = matches.select("request_id", "cible", "member", "id")
        self._found[table_name] = self._scratch.keep(matches, partition_by="cible")
        if table_name in DELETES:
            deleted_df, deleted_count = self._scratch.keep_and_total(
                intervals.select("id", "died").dropna()
            )
            self.deaths[table_name] = broadcast_if_small(deleted_df, deleted_count)


def _last_ids(db: Database) -> dict[str, int]:
    """Return each table's id high-water mark, after which new ids are assigned.

    New parent rows skip the ids used by dangling foreign keys. Otherwise orphaned rows would end
    up referencing them.
    """
    tasks = [partial(db.last_id, name) for name in INSERTS]
    last_ids = dict(zip(INSERTS, run_in_parallel(db.spark, tasks)))
    parent_tables = [name for name in INSERTS if name in DELETES]
    # Ignore dangling foreign keys near the top of the range so they cannot exhaust the id space.
    above_last_id = " OR ".join(
        f"(parent = '{name}' AND id > {last_id} AND id < {(last_id + MAX_ID) // 2})"
        for name, last_id in last_ids.items()
        if name in parent_tables
    )
    max_referenced_ids = (
        references(db, *parent_tables).filter(above_last_id).groupBy("parent").max("id")
    )
    return last_ids | dict(max_referenced_ids.collect())


def _mentions(requests: DataFrame) -> DataFrame:
    """Return one row per key `value` that a request looks up, deletes or inserts.

    `died` is the id of the next delete request for that key.
    """

    def build_key_refs_sql(
        member: str, parent: str, values_sql: str, kinds: list[RequestKind]
    ) -> str:
        return f"""transform(coalesce(IF({build_kind_filter(kinds)}, {values_sql}, NULL), array()),
            value -> struct('{member}' AS member, '{parent}' AS parent, value AS value))"""

    array_exprs = []
    for member, (parent, _) in LOOKUP_SOURCES.items():
        kinds = [kind for kind in ALL_KINDS if member in (*kind.lookups, *kind.lists)]
        values_sql = (
            f"array_distinct({member})"
            if member in kinds[0].lists
            else f"array({member})"
        )
        array_exprs.append(build_key_refs_sql(member, parent, values_sql, kinds))
    for name in filter(INSERTS.get, DELETES):
        array_exprs.append(
            build_key_refs_sql(
                _OWN_VALUE, name, f"array({_FOUND_BY[name]})", [INSERTS[name]]
            )
        )

    key_refs = requests.selectExpr(
        "request_id",
        "cible",
        "IF(verbe = 'delete', request_id, NULL) AS delete_id",
        f"inline(concat({', '.join(array_exprs)}))",
    ).filter("value IS NOT NULL")
    latest_first = [desc("request_id")]
    measures = {"died": last_non_null("delete_id")}
    return with_window_measures(
        key_refs, ["parent", "value"], latest_first, measures
    ).drop("delete_id")
