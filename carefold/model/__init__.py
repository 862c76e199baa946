"""Declarative schemas and constraints for the 26 tables of the care-coordination model."""

from carefold.model.rules import Field, OnDelete, Table, Unique
from carefold.model.tables import (
    ALERT_TYPE,
    CODE_LISTS,
    TABLES,
    VALUE_SET,
    parents_first,
    references_to,
)

__all__ = [
    "ALERT_TYPE",
    "CODE_LISTS",
    "TABLES",
    "VALUE_SET",
    "Field",
    "OnDelete",
    "Table",
    "Unique",
    "parents_first",
    "references_to",
]
