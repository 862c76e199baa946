"""DuckDB SQL equivalents of the `bootstrap` load results."""

from carefold.integrity.checks_sql import (
    ALL_TABLE_ROWS_SQL,
    CODE_LISTS,
    LIST_TABLES,
    INVALID_RECIPIENT_CONDITION,
    REFERENCES,
    REQUIRED_COLUMNS,
    TABLE_ROWS_SQL,
    UNIQUE_KEYS,
)
from carefold.plans.lookups_sql import CODE_ENTRIES, VALUE_SET, codes, is_json

LOAD_CODE_LISTS = f"""
SELECT liste, code, arg_min(libelle, id) AS libelle, min(id) AS source_id
FROM {CODE_ENTRIES} WHERE code IS NOT NULL AND libelle IS NOT NULL GROUP BY liste, code
UNION ALL
SELECT liste, code, NULL, min(id)
FROM {VALUE_SET} WHERE code IN {codes("tre_profession")} GROUP BY liste, code
"""

_ALL_REFERENCES = [
    *REFERENCES,
    ("rdv_patient", "id", "rendez_vous"),
    ("rdv_professionnel", "id", "rendez_vous"),
    ("message", "thread_id", "msg_thread"),
    ("message_destinataire", "id", "message"),
]

_FAILED_CHECKS = {
    "situation_exercice": "date_fin < date_debut",
    "cercle_de_soin": "date_fin < date_debut",
    "rendez_vous": "date_heure_fin <= date_heure_debut",
    "message": "sender_role NOT IN ('professionnel', 'patient', 'secretaire')",
    "message_destinataire": INVALID_RECIPIENT_CONDITION,
    "alerte": f"type_code <> 'ANALYSE_RESULTAT' OR NOT {is_json('payload_json')}",
}

# Deduplication keys for valid rows, for tables that aren't deduplicated by id.
_CONFLICT_KEYS = {
    **{name: ["code"] for name in [*CODE_LISTS, "jdv_profession_autorisee"]},
    **UNIQUE_KEYS,
    "situation_exercice": [
        "professionnel_id",
        "structure_id",
        "nullif(date_fin IS NULL, false)",
    ],
    "rdv_patient": ["id", "patient_id"],
    "rdv_professionnel": ["id", "professionnel_id"],
    "message_destinataire": ["id", "role", "coalesce(pro_id, patient_id)"],
}


def _build_load_ctes(table: str) -> str:
    """Build a table's `sound_` (valid rows) and `loaded_` (deduplicated valid rows) CTEs."""
    violations = [
        f"{column} IS NULL"
        for column in REQUIRED_COLUMNS.get(table, ["code", "libelle"])
    ]
    violations.append(_FAILED_CHECKS.get(table, "false"))
    violations += [
        f"{column} IS NOT NULL AND {column} NOT IN"
        f" (SELECT {'id' if parent in TABLE_ROWS_SQL else 'code'} FROM loaded_{parent})"
        for child, column, parent in _ALL_REFERENCES
        if child == table
    ]
    conflict_key = _CONFLICT_KEYS.get(table, ["id"])
    return f"""
        sound_{table} AS MATERIALIZED (
            FROM {ALL_TABLE_ROWS_SQL[table]} WHERE ({" OR ".join(violations)}) IS NOT TRUE),
        loaded_{table} AS MATERIALIZED (
            FROM sound_{table}
            QUALIFY {" OR ".join(f"{expr} IS NULL" for expr in conflict_key)} OR row_number() OVER (
                PARTITION BY {", ".join(conflict_key)} ORDER BY {"pos" if table in LIST_TABLES else "id"}) = 1)
    """


_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {rows_sql}) AS n_read,
           (SELECT count(*) FROM sound_{table}) AS n_sound,
           (SELECT count(*) FROM loaded_{table}) AS n_loaded
    """ for table, rows_sql in ALL_TABLE_ROWS_SQL.items())

BOOTSTRAP_LOAD = f"""
WITH {", ".join(map(_build_load_ctes, ALL_TABLE_ROWS_SQL))}
SELECT table_name, n_read, n_read - n_sound AS n_rejected, n_sound - n_loaded AS n_skipped, n_loaded
FROM ({_COUNTS})
"""
