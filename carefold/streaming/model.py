"""Streaming appends to the model. Base tables are unchanged, and each gets an append directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from carefold.model import TABLES
from carefold.operators.numbering import number_rows
from carefold.sources.database import STREAM_STATES, Change, Database
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch
from carefold.streaming.tables import AppendTable


class IncrementalModel:
    """Tracks the rows that a stream appends to a set of model tables.

    Each batch appends to every table, then commits by writing a state file under `states/`. Readers
    that open the directory as a source see the batch's rows appear atomically across all tables.
    """

    def __init__(
        self, db: Database, folder: Location, append_tables: Mapping[str, AppendTable]
    ):
        self.db = db
        self.additions = append_tables
        self._states = folder / STREAM_STATES
        self._issued: dict[str, int] = {}
        if not (self._states / "-1").exists():
            self._issued = {
                name: db.last_id(name) if db.has(name) else 0 for name in append_tables
            }
            self.commit(-1)

    def add(
        self,
        batch_id: int,
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        scratch: Scratch,
    ) -> DataFrame:
        """Assign the table's next ids to a batch, append it, and return the written rows."""
        table = self.additions[name]
        last_id = (self._states / str(batch_id - 1)).read_note()["last_ids"][name]
        n_rows = table.append(
            batch_id, number_rows(df, order_by, "id", scratch, last_id)
        )
        self._issued[name] = last_id + n_rows
        return table.read_batch(batch_id)

    def commit(self, batch_id: int) -> Database:
        """Commit a batch that has been written to every table, and return the new state."""
        streamed = {
            name: (table.folder.path, batch_id)
            for name, table in self.additions.items()
        }
        state = self.db.after(Change(last_ids=self._issued, streamed=streamed))
        if not (state_file := self._states / str(batch_id)).exists():
            state_file.publish_note(state.describe())
        return state


def make_append_table(name: str, folder: Location, source_id_col: str) -> AppendTable:
    """Create an `AppendTable` with a model table's schema plus a source record id column."""
    return AppendTable(folder, f"{source_id_col} bigint, {TABLES[name].schema}")
