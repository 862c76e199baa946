"""DuckDB SQL equivalents of the `checks` reports, with the constraints defined independently."""

from carefold.plans.lookups_sql import (
    ALERTS,
    CODE_ENTRIES,
    CONDITIONS,
    ENTITIES,
    FACILITIES,
    PATIENTS_ATTENDING,
    PRACTITIONERS_ATTENDING,
    RECIPIENTS,
    RESULTS,
    THREADS,
    VALUE_SET,
    codes,
    is_json,
)

# Source relation for each model table other than the code lists, including duplicate rows.
TABLE_ROWS_SQL = {
    "jdv_profession_autorisee": VALUE_SET,
    "pathologie": CONDITIONS,
    "entite_juridique": ENTITIES,
    "structure": FACILITIES,
    "professionnel": "professionnel",
    "situation_exercice": "situation_exercice",
    "patient": "patient",
    "cercle_de_soin": "cercle_de_soin",
    "rendez_vous": "rendez_vous",
    "rdv_patient": PATIENTS_ATTENDING,
    "rdv_professionnel": PRACTITIONERS_ATTENDING,
    "document": "document_medical",
    "msg_thread": THREADS,
    "message": "msg_message",
    "message_destinataire": RECIPIENTS,
    "analyse_resultat": "analyse_resultat",
    "alerte": "alerte",
}
LIST_TABLES = ("rdv_patient", "rdv_professionnel", "message_destinataire")

REQUIRED_COLUMNS = {
    "jdv_profession_autorisee": ["code"],
    "pathologie": ["code", "libelle"],
    "entite_juridique": ["siret", "raison_sociale", "type_code"],
    "structure": ["nom", "type_identifiant_code", "identifiant"],
    "professionnel": ["rpps", "nom", "prenom", "profession_code", "diplome_code"],
    "situation_exercice": [
        "professionnel_id",
        "structure_id",
        "mode_exercice_code",
        "date_debut",
    ],
    "patient": ["nom", "prenom"],
    "cercle_de_soin": ["patient_id", "professionnel_id", "role_code", "date_debut"],
    "rendez_vous": ["type_rdv_code", "date_heure_debut", "date_heure_fin"],
    "rdv_patient": ["patient_id"],
    "rdv_professionnel": ["professionnel_id"],
    "document": ["type_document_code", "uri", "created_at"],
    "msg_thread": ["created_at"],
    "message": ["thread_id", "sender_role", "contenu", "created_at"],
    "message_destinataire": ["role", "lu"],
    "analyse_resultat": ["patient_id", "type_analyse_code", "date_resultat"],
    "alerte": ["type_code", "payload_json", "created_at", "lu"],
}

# Foreign keys as (table, column, parent), excluding the four that an extract can't violate.
REFERENCES = [
    ("jdv_profession_autorisee", "code", "tre_profession"),
    ("entite_juridique", "type_code", "tre_type_entite_juridique"),
    ("structure", "type_identifiant_code", "tre_type_identifiant_structure"),
    ("structure", "entite_juridique_id", "entite_juridique"),
    ("professionnel", "profession_code", "tre_profession"),
    ("professionnel", "diplome_code", "tre_diplome"),
    ("situation_exercice", "professionnel_id", "professionnel"),
    ("situation_exercice", "structure_id", "structure"),
    ("situation_exercice", "mode_exercice_code", "tre_mode_exercice"),
    ("cercle_de_soin", "patient_id", "patient"),
    ("cercle_de_soin", "professionnel_id", "professionnel"),
    ("cercle_de_soin", "pathologie_id", "pathologie"),
    ("cercle_de_soin", "role_code", "tre_role_cercle"),
    ("rendez_vous", "structure_id", "structure"),
    ("rendez_vous", "type_rdv_code", "tre_type_rdv"),
    ("rdv_patient", "patient_id", "patient"),
    ("rdv_professionnel", "professionnel_id", "professionnel"),
    ("document", "patient_id", "patient"),
    ("document", "auteur_prof_id", "professionnel"),
    ("document", "auteur_struct_id", "structure"),
    ("document", "type_document_code", "tre_type_doc"),
    ("message", "sender_pro_id", "professionnel"),
    ("message", "sender_patient_id", "patient"),
    ("message_destinataire", "pro_id", "professionnel"),
    ("message_destinataire", "patient_id", "patient"),
    ("analyse_resultat", "patient_id", "patient"),
    ("analyse_resultat", "prescripteur_id", "professionnel"),
    ("analyse_resultat", "laboratoire_id", "structure"),
    ("analyse_resultat", "type_analyse_code", "tre_type_analyse"),
    ("alerte", "cible_pro_id", "professionnel"),
    ("alerte", "cible_struct_id", "structure"),
]

CODE_LISTS = sorted(
    {parent for _, _, parent in REFERENCES if parent not in TABLE_ROWS_SQL}
)
ALL_TABLE_ROWS_SQL = {
    name: f"(FROM nomenclature WHERE liste = '{name}')" for name in CODE_LISTS
} | TABLE_ROWS_SQL

UNIQUE_KEYS = {
    "entite_juridique": ["siret"],
    "structure": ["type_identifiant_code", "identifiant"],
    "professionnel": ["rpps"],
    "patient": ["ins"],
    "cercle_de_soin": [
        "patient_id",
        "professionnel_id",
        "pathologie_id",
        "role_code",
        "date_debut",
    ],
}

INVALID_RECIPIENT_CONDITION = """
CASE WHEN (pro_id IS NULL) = (patient_id IS NULL) THEN true
     WHEN pro_id IS NULL THEN role <> 'patient' ELSE role <> 'professionnel' END
"""


def listing(table: str, columns: str, condition: str) -> str:
    """Build a query for the distinct locators and `columns` of rows matching `condition`."""
    position = "pos" if table in LIST_TABLES else "0"
    return f"""
        SELECT DISTINCT '{table}' AS table_name, id AS row_id, {position} AS pos, {columns}
        FROM {TABLE_ROWS_SQL[table]} WHERE {condition}
    """


CHECK_NOT_NULL = " UNION ALL ".join(
    [
        listing(table, f"'{column}' AS column_name", f"{column} IS NULL")
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    + [
        f"SELECT liste, id, 0, '{column}' FROM {CODE_ENTRIES} WHERE {column} IS NULL"
        for column in ("code", "libelle")
    ]
)

_KEY_TEXTS = {
    "jdv_profession_autorisee": "code",
    "rdv_patient": "id || '/' || patient_id",
    "rdv_professionnel": "id || '/' || professionnel_id",
    "message_destinataire": "id || '/' || pos",
}
_KEYS = " UNION ALL ".join(
    f"SELECT '{table}', {_KEY_TEXTS.get(table, 'id::VARCHAR')} FROM {relation}"
    for table, relation in TABLE_ROWS_SQL.items()
)

CHECK_PRIMARY_KEYS = f"""
SELECT table_name, key_text, count(*) AS n_rows
FROM (SELECT liste AS table_name, code AS key_text FROM {CODE_ENTRIES} UNION ALL {_KEYS})
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
"""

CHECK_UNIQUE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, id AS row_id, min(id) OVER same AS first_id,
           count(*) OVER same AS n_rows
    FROM {TABLE_ROWS_SQL[table]} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)}
    WINDOW same AS (PARTITION BY {", ".join(key)})
    QUALIFY n_rows > 1
    """ for table, key in UNIQUE_KEYS.items())

CHECK_PARTIAL_UNIQUE = f"""
SELECT * FROM (
    SELECT 'open_post' AS rule, id AS row_id, 0 AS pos,
           count(*) OVER (PARTITION BY professionnel_id, structure_id) AS n_rows
    FROM situation_exercice
    WHERE date_fin IS NULL AND professionnel_id IS NOT NULL AND structure_id IS NOT NULL
    UNION ALL
    SELECT 'recipient_pro', id, pos, count(*) OVER (PARTITION BY id, pro_id)
    FROM {RECIPIENTS} WHERE pro_id IS NOT NULL
    UNION ALL
    SELECT 'recipient_patient', id, pos, count(*) OVER (PARTITION BY id, patient_id)
    FROM {RECIPIENTS} WHERE patient_id IS NOT NULL
)
WHERE n_rows > 1
"""


def _parent_keys_sql(parent: str) -> str:
    return (
        f"(SELECT id FROM {TABLE_ROWS_SQL[parent]})"
        if parent in TABLE_ROWS_SQL
        else codes(parent)
    )


CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    listing(
        table,
        f"'{column}' AS column_name, {column}::VARCHAR AS missing_value",
        f"{column} IS NOT NULL AND {column} NOT IN {_parent_keys_sql(parent)}",
    )
    for table, column, parent in REFERENCES
)

CHECK_PERIODS = """
SELECT 'situation_exercice' AS table_name, id AS row_id
FROM situation_exercice WHERE date_fin < date_debut
UNION ALL SELECT 'cercle_de_soin', id FROM cercle_de_soin WHERE date_fin < date_debut
UNION ALL SELECT 'rendez_vous', id FROM rendez_vous WHERE date_heure_fin <= date_heure_debut
"""

CHECK_ENUMS = " UNION ALL ".join(
    listing(table, f"{column} AS bad_value", f"{column} NOT IN ({allowed})")
    for table, column, allowed in [
        ("message", "sender_role", "'professionnel', 'patient', 'secretaire'"),
        ("message_destinataire", "role", "'professionnel', 'patient'"),
        ("alerte", "type_code", "'ANALYSE_RESULTAT'"),
    ]
)

CHECK_ONE_TARGET = f"""
SELECT id AS message_id, pos, role, pro_id, patient_id FROM {RECIPIENTS} WHERE {INVALID_RECIPIENT_CONDITION}
"""

CHECK_PAYLOADS = f"""
SELECT id AS alert_id, payload_json FROM {ALERTS} WHERE NOT {is_json("payload_json")}
"""

CHECK_VALUE_SET = f"""
SELECT id, rpps, profession_code,
       EXISTS (FROM {VALUE_SET} WHERE code = profession_code) AS authorised
FROM professionnel
"""

_APPOINTMENTS = """(
    SELECT * REPLACE (coalesce(patient_ids, []) AS patient_ids,
                      coalesce(professionnel_ids, []) AS professionnel_ids)
    FROM rendez_vous)"""

FIND_REPLAYED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, unnest(ids[2:]) AS row_id, ids[1] AS first_id
    FROM (SELECT * EXCLUDE (id), list(id ORDER BY id) AS ids FROM {relation} GROUP BY ALL)
    """
    for table, relation in [
        ("cercle_de_soin", "cercle_de_soin"),
        ("rendez_vous", _APPOINTMENTS),
        ("document", "document_medical"),
        ("analyse_resultat", RESULTS),
        ("alerte", ALERTS),
    ]
)
