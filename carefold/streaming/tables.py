"""Parquet streaming sinks with idempotent per-batch writes."""

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from carefold.operators.frames import union_all
from carefold.sources.locations import Location

# Number of pending batches that triggers compaction. Readers also see uncompacted batches.
FOLD_EVERY = 20


class AppendTable:
    """An append-only table with one `batch=<batch_id>` partition per batch."""

    def __init__(self, folder: Location, schema: str):
        self.folder = folder.create()
        self.schema = schema

    def append(self, batch_id: int, rows: DataFrame) -> int:
        """Write a batch unless it already exists, and return its row count."""
        columns = StructType.fromDDL(self.schema).names
        return self.partition(batch_id).publish_and_count(rows.selectExpr(*columns))

    def has_batch(self, batch_id: int) -> bool:
        return self.partition(batch_id).exists()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch's partition directly, so the cost is independent of the batch count."""
        return self.partition(batch_id).read(self.schema)

    def read(self, batch_filter: str = "true") -> DataFrame:
        """Read the rows matching `batch_filter`, a SQL predicate on the `batch` column."""
        return (
            self.folder.read(f"{self.schema}, batch bigint")
            .filter(batch_filter)
            .drop("batch")
        )

    def partition(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"


class SummaryTable:
    """A merge-on-read table with one row per key, which any batch can update.

    `merge` must be associative and commutative, and preserve the summary schema. Each batch only
    appends its partial aggregates to `changes/`, so write cost is independent of table size and
    `read` sees them immediately. Periodically, and when the job ends, the changes are compacted
    into a full snapshot at `versions/<batch>`. Files written by this run are deleted one compaction
    after they are superseded, giving active readers time to finish.
    """

    def __init__(
        self, folder: Location, schema: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.changes = AppendTable(folder / "changes", schema)
        self.versions = (folder / "versions").create()
        self.merge = merge
        self._folded = max(map(int, self.versions.names()), default=None)
        self._own: list[tuple[int, Location]] = []

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        if self._folded is None:
            self._publish(batch_id, self.merge(rows))
        elif batch_id > self._folded and not self.changes.has_batch(batch_id):
            self.changes.append(batch_id, self.merge(rows))
            self._own.append((self._folded, self.changes.partition(batch_id)))
            if batch_id - self._folded >= FOLD_EVERY:
                self.fold()

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with all batches completed since."""
        if self._folded is None:
            return self.changes.read("false")
        snapshot_df = (self.versions / str(self._folded)).read(self.changes.schema)
        pending_dfs = [
            self.changes.read_batch(batch_id) for batch_id in self._pending()
        ]
        return (
            self.merge(union_all([snapshot_df, *pending_dfs]))
            if pending_dfs
            else snapshot_df
        )

    def fold(self) -> DataFrame:
        """Compact any pending changes into a new snapshot and return the table."""
        if self._folded is not None and (pending_batch_ids := self._pending()):
            self._publish(pending_batch_ids[-1], self.read())
        return self.read()

    def _pending(self) -> list[int]:
        return list(takewhile(self.changes.has_batch, count(self._folded + 1)))

    def _publish(self, batch_id: int, rows: DataFrame) -> None:
        snapshot_dir = self.versions / str(batch_id)
        snapshot_dir.publish(rows)
        while self._own and self._own[0][0] < self._folded:
            fs, path = self._own.pop(0)[1].hadoop()
            fs.delete(path, True)
        self._own.append((batch_id, snapshot_dir))
        self._folded = batch_id
