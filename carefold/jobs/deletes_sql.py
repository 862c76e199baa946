"""DuckDB SQL equivalents of the `deletes` job results."""

from carefold.feed.validation_sql import REQUESTS
from carefold.integrity.checks_sql import REFERENCES, TABLE_ROWS_SQL, listing
from carefold.plans.lookups_sql import (
    CODE_ENTRIES,
    CONDITIONS,
    PRACTITIONERS_ATTENDING,
    RECIPIENTS,
    utc_day,
)


def _requested_deletes_cte(table: str, column: str, request_field: str) -> str:
    return f"""
        WITH gone AS MATERIALIZED (
            SELECT id FROM {TABLE_ROWS_SQL[table]}
            WHERE {column} IN (SELECT m['{request_field}'] FROM ({REQUESTS})
                               WHERE verbe = 'delete' AND cible = '{table}'))
    """


def _delete_effects_sql(**columns_by_effect: dict[str, str]) -> str:
    return " UNION ALL ".join(
        listing(table, f"'{effect}' AS effect", f"{column} IN (FROM gone)")
        for effect, columns in columns_by_effect.items()
        for table, column in columns.items()
    )


DELETE_PATIENTS = _requested_deletes_cte("patient", "ins", "ins") + _delete_effects_sql(
    deleted={
        "patient": "id",
        "cercle_de_soin": "patient_id",
        "rdv_patient": "patient_id",
        "document": "patient_id",
        "message_destinataire": "patient_id",
        "analyse_resultat": "patient_id",
    },
    cleared={"message": "sender_patient_id"},
)

DELETE_PRACTITIONERS = _requested_deletes_cte(
    "professionnel", "rpps", "rpps"
) + _delete_effects_sql(
    deleted={
        "professionnel": "id",
        "situation_exercice": "professionnel_id",
        "cercle_de_soin": "professionnel_id",
        "rdv_professionnel": "professionnel_id",
        "message_destinataire": "pro_id",
        "alerte": "cible_pro_id",
    },
    cleared={
        "document": "auteur_prof_id",
        "message": "sender_pro_id",
        "analyse_resultat": "prescripteur_id",
    },
)

_FACILITY_EFFECTS = _delete_effects_sql(
    deleted={
        "structure": "id",
        "situation_exercice": "structure_id",
        "alerte": "cible_struct_id",
    },
    cleared={
        "rendez_vous": "structure_id",
        "document": "auteur_struct_id",
        "analyse_resultat": "laboratoire_id",
    },
)

DELETE_FACILITIES = f"""
{_requested_deletes_cte("structure", "nom", "structure_nom")}
SELECT * EXCLUDE (pos) FROM ({_FACILITY_EFFECTS})
"""

DELETE_LEGAL_ENTITIES = f"""
{_requested_deletes_cte("entite_juridique", "siret", "siret")}
SELECT f.id, nom, nullif(entite_juridique_id, gone.id) AS entite_juridique_id,
       gone.id IS NOT NULL AS cleared
FROM {TABLE_ROWS_SQL["structure"]} f LEFT JOIN gone ON gone.id = f.entite_juridique_id
"""

APPLY_DELETE_FEED = f"""
SELECT table_name, row_id, pos, IF(bool_or(effect = 'deleted'), 'deleted', 'cleared') AS effect
FROM (
    ({DELETE_PATIENTS})
    UNION ALL ({DELETE_PRACTITIONERS})
    UNION ALL ({_requested_deletes_cte("structure", "nom", "structure_nom")} {_FACILITY_EFFECTS})
    UNION ALL (
        {_requested_deletes_cte("entite_juridique", "siret", "siret")}
        {_delete_effects_sql(deleted={"entite_juridique": "id"}, cleared={"structure": "entite_juridique_id"})}
    )
)
GROUP BY ALL
"""

DELETE_CONDITIONS = f"""
SELECT c.* REPLACE (nullif(pathologie_id, gone.id) AS pathologie_id), gone.id IS NOT NULL AS cleared
FROM cercle_de_soin c
LEFT JOIN (FROM {CONDITIONS} WHERE code IN ('AF-003', 'AF-010', 'AF-030')) gone
       ON gone.id = c.pathologie_id
"""

_CUTOFF = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
_EXPIRED = " UNION ALL ".join(
    listing(table, "true AS expired", predicate)
    for table, predicate in {
        "msg_thread": "id IN (FROM silent)",
        "message": "thread_id IN (FROM silent)",
        "message_destinataire": "thread_id IN (FROM silent)",
        "rendez_vous": f"date_heure_fin < {_CUTOFF}",
        "rdv_patient": f"date_heure_fin < {_CUTOFF}",
        "rdv_professionnel": f"date_heure_fin < {_CUTOFF}",
    }.items()
)

DELETE_EXPIRED_RECORDS = f"""
WITH silent AS (
    SELECT thread_id FROM msg_message GROUP BY thread_id HAVING max(created_at) < {_CUTOFF}
)
SELECT table_name, row_id, pos FROM ({_EXPIRED})
"""

_CODE_USES = " UNION ALL ".join(
    listing(table, f"'{parent}' AS liste, {column} AS code", "true")
    for table, column, parent in REFERENCES
    if parent.startswith("tre_")
)

DELETE_CODES_RESTRICTED = f"""
SELECT liste, code, count(row_id) AS n_blocking, n_blocking = 0 AS deletable
FROM (SELECT DISTINCT liste, code FROM {CODE_ENTRIES} WHERE code IS NOT NULL)
LEFT JOIN ({_CODE_USES}) USING (liste, code)
GROUP BY liste, code
"""

DELETE_PARTICIPANTS = f"""
WITH leavers AS (
    SELECT professionnel_id, max(date_fin) AS last_day FROM situation_exercice
    GROUP BY ALL HAVING count(date_fin) = count(*)
), elements (table_name, row_id, pos, professionnel_id, instant) AS (
    SELECT 'rdv_professionnel', id, pos, professionnel_id, date_heure_debut
    FROM {PRACTITIONERS_ATTENDING}
    UNION ALL SELECT 'message_destinataire', id, pos, pro_id, created_at FROM {RECIPIENTS}
)
SELECT table_name, row_id, pos, professionnel_id FROM elements JOIN leavers USING (professionnel_id)
WHERE {utc_day("instant")} > last_day
"""
