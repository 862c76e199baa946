"""Access to model tables by name, backed by raw extracts or job outputs."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from carefold.model import TABLES
from carefold.session import JOIN_SETTINGS, set_defaults
from carefold.sources import extracts
from carefold.sources.locations import Location

START_MARKER = "_STARTED.json"
COMPLETION_MARKER = "_COMPLETE.json"

# Streams never complete, so they record their state in this folder after each micro-batch.
STREAM_STATES = "states"

# Name of the table in which a snapshot stores the ids of fully processed requests.
HANDLED = "handled_requests"

# Maximum total file size for broadcasting terminology tables.
BROADCAST_BYTES = 2 * 2**20

# Excluded from the deduplication key so Spark can prune them from queries that don't use them.
_LONG_TEXTS = {"fichier_uri", "resume_texte", "payload_json"}


@dataclass(frozen=True)
class Change:
    """The updates that one job step makes to a `Database` snapshot."""

    written: Mapping[str, str] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    loaded: frozenset[str] = frozenset()
    streamed: Mapping[str, tuple[str, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class Database:
    """A snapshot of the model: the raw extracts plus any tables since written by jobs.

    `written` maps each written table to its path, and `last_ids` to its id high-water mark.
    Tables in `loaded` have been through a load, so their keys are unique. `streamed` lists the
    folders since appended to each table by streams, each with its last completed batch id.
    """

    folder: Location
    written: Mapping[str, str] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    loaded: frozenset[str] = frozenset()
    streamed: Mapping[str, Sequence[tuple[str, int]]] = field(default_factory=dict)
    _scans: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )
    _sizes: dict[str, int] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Database:
        """Open a folder of extracts, a completed job's output or a stream's latest snapshot.

        Also applies any `JOIN_SETTINGS` not already set on the session.
        """
        if isinstance(source, Database):
            return source
        set_defaults(spark, JOIN_SETTINGS)
        folder = Location(spark, os.fspath(source))
        marker = folder / COMPLETION_MARKER
        states_folder = folder / STREAM_STATES
        if states_folder.exists() and (state_ids := states_folder.names()):
            marker = states_folder / max(state_ids, key=int)
        if not marker.exists():
            if (folder / START_MARKER).exists():
                raise FileNotFoundError(
                    f"The job that writes {folder.path} hasn't finished."
                )
            return cls(folder)
        metadata = marker.read_note()
        folder = Location(spark, metadata["extracts"])
        loaded = frozenset(metadata["loaded"])
        streamed = metadata.get("streamed", {})
        return cls(folder, metadata["tables"], metadata["last_ids"], loaded, streamed)

    def describe(self) -> dict:
        """Return the completion marker metadata that `open` uses to restore this snapshot."""
        return {
            "extracts": self.folder.absolute().path,
            "tables": dict(self.written),
            "last_ids": dict(self.last_ids),
            "loaded": sorted(self.loaded),
        } | ({"streamed": dict(self.streamed)} if self.streamed else {})

    def after(self, *changes: Change) -> Database:
        """Return a new snapshot with `changes` applied in order."""
        written, last_ids, streamed = (
            dict(self.written),
            dict(self.last_ids),
            self.streamed,
        )
        for change in changes:
            written.update(change.written)
            streamed = {
                name: outputs
                for name, outputs in streamed.items()
                if name not in change.written
            }
            for name, output in change.streamed.items():
                streamed[name] = [*streamed.get(name, ()), output]
            for name, last_id in change.last_ids.items():
                last_ids[name] = max(last_id, last_ids.get(name, last_id))
        loaded = self.loaded.union(*(change.loaded for change in changes))
        return replace(
            self, written=written, last_ids=last_ids, loaded=loaded, streamed=streamed
        )

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def extract(self, name: str) -> DataFrame:
        """Read a raw extract, reusing the DataFrame so its files are listed only once."""
        if name not in self._scans:
            self._scans[name] = extracts.read_extract(self.folder, name)
        return self._scans[name]

    def feed(self) -> DataFrame:
        """Return the pending requests, including duplicates."""
        if path := self.written.get(extracts.FEED):
            return self.unhandled(
                Location(self.spark, path).read(extracts.SCHEMAS[extracts.FEED])
            )
        return self.unhandled(self.extract(extracts.FEED))

    def handled(self) -> DataFrame:
        """Return the ids of processed requests, which must not be reapplied."""
        path = self.written.get(HANDLED)
        return (
            Location(self.spark, path).read("id bigint")
            if path
            else self.spark.range(0)
        )

    def unhandled(self, requests: DataFrame) -> DataFrame:
        """Filter out `handled` requests from a batch or streaming DataFrame."""
        if HANDLED not in self.written:
            return requests
        return requests.join(self.handled(), "id", "left_anti")

    def has(self, name: str) -> bool:
        """Return whether a model table exists. A source may contain only some of the extracts."""
        extract_name = extracts.get_extract_name(name)
        return (
            name in self.written
            or extracts.get_extract_location(self.folder, extract_name).exists()
        )

    def stored(self, name: str) -> DataFrame:
        """Read a model table without deduplicating. Cheapest when duplicates don't matter."""
        df = self._before_streams(name)
        for path, last_batch in self.streamed.get(name, ()):
            batches = Location(self.spark, path).read(
                f"{TABLES[name].schema}, batch bigint"
            )
            df = df.union(
                batches.filter(f"batch BETWEEN 0 AND {last_batch}").drop("batch")
            )
        return df

    def _before_streams(self, name: str) -> DataFrame:
        if name not in self.written:
            return extracts.unpack_table(
                self.extract(extracts.get_extract_name(name)), name
            )
        path = self.written[name]
        if path not in self._scans:
            self._scans[path] = Location(self.spark, path).read(TABLES[name].schema)
        return self._scans[path]

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read a deduplicated model table, optionally selecting only its locator and `columns`."""
        df = self.stored(name)
        if columns:
            return self.without_copies(
                name, df.selectExpr(*TABLES[name].locator, *columns)
            )
        if self.has_copies(name):
            return df.dropDuplicates(
                [c for c in TABLES[name].columns if c not in _LONG_TEXTS]
            )
        return df

    def has_copies(self, name: str) -> bool:
        """Return whether a table may contain exact duplicate rows, including the id."""
        return name in extracts.EXTRACTS_WITH_DUPLICATES - self.loaded

    def without_copies(self, name: str, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` if needed. They must come from table `name` and include its id."""
        return rows.distinct() if self.has_copies(name) else rows

    def broadcast_if_small(self, rows: DataFrame, *names: str) -> DataFrame:
        """Add a broadcast hint if `rows` come from terminology tables within `BROADCAST_BYTES`.

        Codes are low-cardinality join keys, so they shuffle unevenly. Other tables grow with the
        data, so Spark chooses their join strategy from runtime statistics.
        """
        if any(
            extracts.get_extract_name(name) != extracts.TERMINOLOGY for name in names
        ):
            return rows
        extract_path = extracts.get_extract_location(
            self.folder, extracts.TERMINOLOGY
        ).path
        paths = {self.written.get(name, extract_path) for name in names}
        for path in paths:
            if path not in self._sizes:
                self._sizes[path] = Location(self.spark, path).size()
        return (
            broadcast(rows)
            if sum(map(self._sizes.get, paths)) <= BROADCAST_BYTES
            else rows
        )

    def is_unchanged(self, *names: str) -> bool:
        """Return whether all the given tables are still read directly from the extracts."""
        return {*self.written, *self.streamed}.isdisjoint(names)

    def with_lists(self, name: str) -> DataFrame:
        """Return appointments or messages with their attendees or recipients as array columns."""
        child_tables = [
            table for table in extracts.LIST_COLUMNS if TABLES[table].owner == name
        ]
        if self.is_unchanged(name, *child_tables):
            return self.extract(extracts.get_extract_name(name))
        df = self.stored(name)
        for table in child_tables:
            df = df.join(
                extracts.pack_list_table(self.stored(table), table), "id", "left"
            )
        return df

    def with_owner(self, name: str, *columns: str) -> DataFrame:
        """Return attendees or recipients with `columns` from the parent appointment or message."""
        table = TABLES[name]
        if self.is_unchanged(name, table.owner):
            return extracts.unpack_table(
                self.extract(extracts.get_extract_name(name)), name, *columns
            )
        return self._join_owner(name, self.stored(name), columns)

    def listed(self, name: str, fields: Sequence[str], *columns: str) -> DataFrame:
        """Return distinct values of `fields` per appointment or message, with its id and `columns`.

        Rows whose first field is null are dropped. Arrays are deduplicated before being exploded,
        and flat tables are read directly rather than aggregated back into arrays.
        """
        row_id = TABLES[name].row_id
        if self.is_unchanged(name, TABLES[name].owner):
            df = self.extract(extracts.get_extract_name(name)).selectExpr(
                f"id AS {row_id}", extracts.distinct_elements(name, fields), *columns
            )
        else:
            df = self.stored(name).select(row_id, *fields)
            df = df if name in self.loaded else df.distinct()
            df = self._join_owner(name, df, columns) if columns else df
        return df.filter(f"{fields[0]} IS NOT NULL")

    def _join_owner(
        self, name: str, rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        table = TABLES[name]
        parents = self.stored(table.owner).selectExpr(f"id AS {table.row_id}", *columns)
        return rows.join(parents, table.row_id)

    def last_id(self, name: str) -> int:
        """Return the highest id a table has ever contained, or 0 if there is none.

        Tables in the same extract share an id sequence, so all ids in the extract are considered.
        """
        if name in self.written:
            max_id_df = self.stored(name).agg(F.max(TABLES[name].row_id))
        else:
            max_id_df = self.extract(extracts.get_extract_name(name)).agg(F.max("id"))
        candidate_ids = [max_id_df.first()[0], self.last_ids.get(name)]
        return max(
            (last_id for last_id in candidate_ids if last_id is not None), default=0
        )


Source = str | os.PathLike | Database
