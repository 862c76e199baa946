"""Classes for declaring table schemas and constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum


class OnDelete(Enum):
    """The ON DELETE action of a foreign key. `CLEAR` corresponds to SET NULL."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    CLEAR = "clear"


@dataclass(frozen=True)
class Field:
    """A column definition and its column-level constraints.

    `default` is a SQL expression for omitted values, where `now` is the insert timestamp. A `hidden`
    column only records a row's position in the source extract and is not exposed to SQL users.
    """

    name: str
    type: str = "string"
    required: bool = False
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT
    allowed: Sequence[str] = ()
    holds_json: bool = False
    default: str | None = None
    hidden: bool = False


@dataclass(frozen=True)
class Unique:
    """A unique constraint on `columns`, optionally limited to rows that satisfy `where`."""

    name: str
    columns: Sequence[str]
    where: str | None = None

    @property
    def applies(self) -> str:
        """SQL predicate for the rows subject to this constraint. Keys containing a null are exempt."""
        not_null_checks = [f"{column} IS NOT NULL" for column in self.columns]
        return " AND ".join(
            [*not_null_checks, f"({self.where})"] if self.where else not_null_checks
        )


@dataclass(frozen=True)
class Table:
    """The schema and constraints of a model table.

    `checks` maps constraint names to SQL predicates that must not be false. Reports identify a row
    by the `row_id` column, plus `pos` if the row is an element of a list owned by a parent row.
    """

    name: str
    fields: Sequence[Field]
    primary_key: Sequence[str] = ("id",)
    unique: Sequence[Unique] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    row_id: str = "id"

    def __getitem__(self, column: str) -> Field:
        return {f.name: f for f in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def visible_columns(self) -> list[str]:
        return [f.name for f in self.fields if not f.hidden]

    @property
    def schema(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    @property
    def references(self) -> list[Field]:
        return [f for f in self.fields if f.parent]

    @property
    def key(self) -> str:
        """The single primary key column that foreign keys reference."""
        (column,) = self.primary_key
        return column

    @property
    def owner(self) -> str | None:
        """The parent table that owns this table's rows as list elements, if any."""
        return self[self.row_id].parent

    @property
    def locator(self) -> list[str]:
        """The columns that uniquely identify a row and define insertion order."""
        return [self.row_id, "pos"] if self.owner else [self.row_id]

    @property
    def natural_keys(self) -> list[Unique]:
        """The unique keys on which rows can conflict, excluding generated surrogate keys."""
        has_surrogate_key = list(self.primary_key) == self.locator
        return [
            *([] if has_surrogate_key else [Unique("primary_key", self.primary_key)]),
            *self.unique,
        ]
