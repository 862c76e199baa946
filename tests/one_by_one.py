"""In-memory reference model for the batch jobs. Applies requests and statements sequentially."""

import json
import re
from collections import Counter
from datetime import date, datetime
from itertools import count, product

from carefold import Database
from carefold.feed.requests import DELETES, INSERTS, LOOKUP_SOURCES
from carefold.feed.validation_sql import REQUESTS
from carefold.model import CODE_LISTS, TABLES, OnDelete, references_to
from tests.comparison import connect_duckdb

CASTS = {
    "string": (r"(?s).*", str),
    "bigint": (
        r"-?[0-9]+",
        lambda text: int(text) if -(2**63) <= int(text) < 2**63 else None,
    ),
    "boolean": ("true|false", "true".__eq__),
    "date": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    "timestamp": (r"[0-9-]{10}T[0-9:]{8}Z", datetime.fromisoformat),
}


def read_requests(input_dir) -> list[dict]:
    """Return feed requests ordered by ID, each with its payload `m` and `valid` flag."""
    rows = (
        connect_duckdb(input_dir)
        .sql(f"FROM ({REQUESTS}) ORDER BY request_id")
        .to_arrow_table()
        .to_pylist()
    )
    return [row | {"m": dict(row["m"] or ())} for row in rows]


def get_unique_keys(table_name: str, row: dict) -> set[tuple]:
    keys = [key.columns for key in TABLES[table_name].natural_keys] + [["id"]]
    if table_name == "situation_exercice" and row.get("date_fin"):
        return set()
    key_values = [[row.get(column) for column in key] for key in keys]
    return {
        (i, *map(str, value)) for i, value in enumerate(key_values) if None not in value
    }


class ReferenceModel:
    def __init__(self, spark, input_dir):
        db = Database.open(spark, input_dir)
        self.rows = {name: db.table(name).toArrow().to_pylist() for name in TABLES}
        self._ids = count(2**62)

    def apply(self, request: dict) -> tuple[str, int, int, int]:
        handler = self._insert if request["verbe"] == "insert" else self._delete
        return handler(request["cible"], request["m"])

    def _find(self, lookup_field: str, values: list) -> list[int]:
        table_name, column = LOOKUP_SOURCES[lookup_field]
        return [
            r["id"]
            for r in self.rows[table_name]
            if r.get(column) is not None and r[column] in values
        ]

    def _insert(self, table_name: str, payload: dict) -> tuple[str, int, int, int]:
        spec = INSERTS[table_name]
        insert_counts = Counter()
        candidate_ids = [
            (
                [None]
                if payload.get(field) is None
                else sorted(self._find(field, [payload[field]]))
            )
            for field in spec.lookups
        ]
        if not all(candidate_ids):
            return "unmatched", 0, 0, 0
        for parent_ids in product(
            *(ids[:1] if spec.lowest_match else ids for ids in candidate_ids)
        ):
            row = payload | dict(
                zip(spec.lookups.values(), parent_ids), id=next(self._ids)
            )
            if self._is_taken(table_name, row):
                continue
            self.rows[table_name].append(row)
            insert_counts["rows"] += 1
            for list_field in spec.lists:
                attendee_table = LOOKUP_SOURCES[list_field][0]
                attendee_keys = [
                    str(value) for value in json.loads(payload.get(list_field) or "[]")
                ]
                for attendee_id in self._find(list_field, attendee_keys):
                    self.rows[f"rdv_{attendee_table}"].append(
                        {f"{attendee_table}_id": attendee_id}
                    )
                    insert_counts["attendances"] += 1
        return (
            "applied" if insert_counts else "skipped",
            insert_counts["rows"],
            insert_counts["attendances"],
            0,
        )

    def _is_taken(self, table_name: str, row: dict) -> bool:
        return any(
            existing_row.get(key.columns[0]) == row.get(key.columns[0])
            and get_unique_keys(table_name, row)
            & get_unique_keys(table_name, existing_row)
            for key in TABLES[table_name].natural_keys
            for existing_row in self.rows[table_name]
        )

    def _delete(self, table_name: str, payload: dict) -> tuple[str, int, int, int]:
        (lookup_field,) = DELETES[table_name].lookups
        deleted_ids = set(self._find(lookup_field, [payload[lookup_field]]))
        action_counts = Counter()
        self.rows[table_name] = [
            row for row in self.rows[table_name] if row["id"] not in deleted_ids
        ]
        for child_table, fk in references_to(table_name):
            child_rows = [
                row
                for row in self.rows[child_table.name]
                if row.get(fk.name) in deleted_ids
            ]
            action_counts[fk.on_delete] += len(child_rows)
            if child_rows and fk.on_delete is OnDelete.CASCADE:
                self.rows[child_table.name] = [
                    row
                    for row in self.rows[child_table.name]
                    if row.get(fk.name) not in deleted_ids
                ]
            for row in child_rows:
                row[fk.name] = None
        outcome = "applied" if deleted_ids else "unmatched"
        return (
            outcome,
            len(deleted_ids),
            action_counts[OnDelete.CASCADE],
            action_counts[OnDelete.CLEAR],
        )

    def run_statements(self, statements: list[list[dict]]) -> dict[int, tuple]:
        """Apply insert statements and return (outcome, `created_at`, `lu`) by staged row ID."""
        existing_keys = {
            name: {k for row in rows for k in get_unique_keys(name, row)}
            for name, rows in self.rows.items()
        }
        parent_keys = {
            (name, _parent_key(name, row)) for name in TABLES for row in self.rows[name]
        }
        outcomes = {}
        for staged_rows in statements:
            table_name, statement_time = staged_rows[0]["cible"], min(
                row["emis_le"] for row in staged_rows
            )
            rows = {
                row["id"]: _cast_staged_row(
                    table_name, row["valeurs"] or [], statement_time
                )
                for row in staged_rows
            }
            outcomes |= dict.fromkeys(rows, ("refused", None, None))
            if None in rows.values():
                continue
            new_rows, new_keys = {}, set()
            for staged_id, row in rows.items():
                if not any(
                    key in existing_keys[table_name] or key in new_keys
                    for key in get_unique_keys(table_name, row)
                ):
                    new_rows[staged_id] = row
                    new_keys |= get_unique_keys(table_name, row)
            foreign_keys = {
                (f.parent, r.get(f.name))
                for f in TABLES[table_name].references
                for r in new_rows.values()
            }
            if all(fk[1] is None or fk in parent_keys for fk in foreign_keys):
                existing_keys[table_name] |= new_keys
                parent_keys |= {
                    (table_name, _parent_key(table_name, row))
                    for row in new_rows.values()
                }
                self.rows[table_name] += new_rows.values()
                outcomes |= dict.fromkeys(rows, ("skipped", None, None))
                outcomes |= {
                    row_id: ("inserted", r.get("created_at"), r.get("lu"))
                    for row_id, r in new_rows.items()
                }
        return outcomes


def _parent_key(table_name: str, row: dict) -> object:
    return (
        row["code"]
        if table_name in CODE_LISTS and row["libelle"] is not None
        else row.get("id")
    )


def _cast_staged_row(
    table_name: str, entries: list[dict | None], statement_time: datetime
) -> dict | None:
    """Cast a staged row and apply column defaults. Return None if the row is invalid."""
    if table_name not in TABLES or None in entries:
        return None
    generated_columns = [
        "pos",
        "source_id",
        *["id"] * (table_name not in ("rendez_vous", "msg_thread", "message")),
    ]
    fields = {
        field.name: field
        for field in TABLES[table_name].fields
        if field.name not in generated_columns
    }
    raw_values = {entry["colonne"]: entry["valeur"] for entry in entries}
    if len(raw_values) < len(entries) or raw_values.keys() - fields.keys():
        return None
    row = {
        column: value
        for column, value in (("created_at", statement_time), ("lu", False))
        if column in fields
    }
    try:
        for column, text in raw_values.items():
            pattern, cast = CASTS[fields[column].type]
            row[column] = None if text is None else cast(re.fullmatch(pattern, text)[0])
            if text is not None and row[column] is None:
                return None
        json.loads(row.get("payload_json", "0"), parse_constant=int)
    except (TypeError, ValueError):
        return None
    return row if _is_valid_row(table_name, {"id": 0} | row, fields.values()) else None


def _is_valid_row(table_name: str, row: dict, fields) -> bool:
    if any(field.required and row.get(field.name) is None for field in fields):
        return False
    if table_name == "message_destinataire":
        ids_present = [
            row.get(column) is not None for column in ("pro_id", "patient_id")
        ]
        return any(ids_present) and ids_present == [
            row["role"] == "professionnel",
            row["role"] == "patient",
        ]
    if table_name == "rendez_vous":
        return row["date_heure_fin"] > row["date_heure_debut"]
    has_valid_dates = not row.get("date_fin") or row["date_fin"] >= row["date_debut"]
    return has_valid_dates and all(
        row[f.name] in f.allowed for f in fields if f.allowed
    )
