"""DuckDB SQL equivalents of the jobs in `inserts`."""

from carefold.feed.validation_sql import REQUESTS
from carefold.plans.lookups_sql import (
    CONDITIONS,
    ENTITIES,
    FACILITIES,
    PATIENTS_ATTENDING,
)

_PARENTS = {
    "ins": ("all_patients", "ins"),
    "rpps": ("all_practitioners", "rpps"),
    "structure_nom": ("all_facilities", "nom"),
    "raison_sociale": (ENTITIES, "raison_sociale"),
    "pathologie_code": (CONDITIONS, "code"),
}

_LOOKUPS = {
    "patient": {},
    "professionnel": {},
    "structure": {"raison_sociale": "entity_id"},
    "situation_exercice": {"rpps": "professionnel_id", "structure_nom": "structure_id"},
    "cercle_de_soin": {
        "ins": "patient_id",
        "rpps": "professionnel_id",
        "pathologie_code": "pathologie_id",
    },
    "rendez_vous": {"structure_nom": "structure_id"},
    "document": {"ins": "patient_id", "rpps": "auteur_prof_id"},
    "analyse_resultat": {
        "ins": "patient_id",
        "rpps": "prescripteur_id",
        "structure_nom": "laboratoire_id",
    },
    "alerte": {"rpps": "cible_pro_id"},
}


def matched(table: str) -> str:
    """Build a subquery with one row per valid insert request and matching parent combination."""
    id_columns, joins, match_filters = "", "", ""
    for field, column in _LOOKUPS[table].items():
        parent_table, join_key = _PARENTS[field]
        id_columns += f", by_{field}.id AS {column}"
        joins += f" LEFT JOIN {parent_table} by_{field} ON by_{field}.{join_key} = m['{field}']"
        match_filters += f" AND (m['{field}'] IS NULL OR by_{field}.id IS NOT NULL)"
    return f"""(
        SELECT requests.request_id, emis_le, m {id_columns} FROM requests {joins}
        WHERE valid AND verbe = 'insert' AND cible = '{table}' {match_filters})"""


def _new_id_sql(table: str, extract: str = "") -> str:
    order_by = ", ".join(["request_id", *_LOOKUPS[table].values()])
    max_id_sql = f"(SELECT coalesce(max(id), 0) FROM {extract or table})"
    return f"{max_id_sql} + row_number() OVER (ORDER BY {order_by}) AS id"


WITH_STORED_PARENTS = f"""
WITH requests AS MATERIALIZED ({REQUESTS}),
     all_patients AS (FROM patient),
     all_practitioners AS (FROM professionnel),
     all_facilities AS {FACILITIES}
"""

_NEW_ROWS = {
    "patient": f"""
        SELECT request_id, {_new_id_sql("patient")}, m['ins'] AS ins, m['nom'] AS nom,
               m['prenom'] AS prenom, try_cast(m['date_naissance'] AS DATE) AS date_naissance
        FROM {matched("patient")} r
        WHERE NOT EXISTS (FROM patient p WHERE p.ins = r.m['ins'])
          AND NOT EXISTS (FROM {matched("patient")} e
                          WHERE e.m['ins'] = r.m['ins'] AND e.request_id < r.request_id)
    """,
    "professionnel": f"""
        SELECT request_id, {_new_id_sql("professionnel")}, m['rpps'] AS rpps, m['nom'] AS nom,
               m['prenom'] AS prenom, m['profession_code'] AS profession_code,
               m['diplome_code'] AS diplome_code
        FROM (SELECT DISTINCT ON (m['rpps']) * FROM {matched("professionnel")}
              ORDER BY request_id) r
        ANTI JOIN professionnel p ON p.rpps = m['rpps']
    """,
    "structure": f"""
        SELECT request_id, {_new_id_sql("structure", "organisation")}, m['nom'] AS nom,
               m['type_identifiant_code'] AS type_identifiant_code,
               m['identifiant'] AS identifiant, entity_id AS entite_juridique_id
        FROM (SELECT DISTINCT ON (m['type_identifiant_code'], m['identifiant']) *
              FROM {matched("structure")} ORDER BY request_id, entity_id) r
        ANTI JOIN {FACILITIES} f
          ON f.type_identifiant_code = m['type_identifiant_code']
         AND f.identifiant = m['identifiant']
    """,
    "situation_exercice": f"""
        SELECT request_id, professionnel_id, structure_id, {_new_id_sql("situation_exercice")},
               m['mode_exercice_code'] AS mode_exercice_code,
               try_cast(m['date_debut'] AS DATE) AS date_debut,
               try_cast(m['date_fin'] AS DATE) AS date_fin
        FROM (SELECT *, min(request_id) FILTER (m['date_fin'] IS NULL)
                            OVER (PARTITION BY professionnel_id, structure_id) AS first_open
              FROM {matched("situation_exercice")}) r
        WHERE m['date_fin'] IS NOT NULL OR request_id = first_open AND NOT EXISTS (
            FROM situation_exercice s WHERE s.date_fin IS NULL
            AND s.professionnel_id = r.professionnel_id AND s.structure_id = r.structure_id)
    """,
    "cercle_de_soin": f"""
        SELECT *, {_new_id_sql("cercle_de_soin")}
        FROM (SELECT request_id, patient_id, professionnel_id, pathologie_id,
                     m['role_code'] AS role_code, try_cast(m['date_debut'] AS DATE) AS date_debut
              FROM {matched("cercle_de_soin")}
              QUALIFY pathologie_id IS NULL OR request_id = min(request_id) OVER (
                  PARTITION BY patient_id, professionnel_id, pathologie_id, role_code, date_debut))
        ANTI JOIN cercle_de_soin
            USING (patient_id, professionnel_id, pathologie_id, role_code, date_debut)
    """,
    "rendez_vous": f"""
        SELECT request_id, structure_id, {_new_id_sql("rendez_vous")},
               m['type_rdv_code'] AS type_rdv_code,
               emis_le + INTERVAL 1440 MINUTE AS date_heure_debut,
               emis_le + INTERVAL 1470 MINUTE AS date_heure_fin,
               m['lieu'] AS lieu, m['objet'] AS objet,
               coalesce((SELECT string_agg(p.id, ',' ORDER BY p.id) FROM all_patients p
                         WHERE list_contains(try(m['patients'] ->> '$[*]'), p.ins)), '')
                   AS patient_ids,
               coalesce((SELECT string_agg(p.id, ',' ORDER BY p.id) FROM all_practitioners p
                         WHERE list_contains(try(m['professionnels'] ->> '$[*]'), p.rpps)), '')
                   AS professionnel_ids
        FROM {matched("rendez_vous")}
    """,
    "document": f"""
        SELECT request_id, patient_id, auteur_prof_id, {_new_id_sql("document", "document_medical")},
               m['type_document_code'] AS type_document_code, m['uri'] AS uri, m['titre'] AS titre,
               coalesce(try_cast(m['created_at'] AS TIMESTAMPTZ), emis_le) AS created_at
        FROM {matched("document")}
    """,
    "analyse_resultat": f"""
        SELECT {_new_id_sql("analyse_resultat")}, request_id, patient_id, prescripteur_id,
               laboratoire_id, m['type_analyse_code'] AS type_analyse_code,
               try_cast(m['date_prelevement'] AS DATE) AS date_prelevement,
               try_cast(m['date_resultat'] AS DATE) AS date_resultat,
               m['fichier_uri'] AS fichier_uri, m['resume_texte'] AS resume_texte
        FROM {matched("analyse_resultat")}
    """,
    "alerte": f"""
        SELECT request_id, cible_pro_id, {_new_id_sql("alerte")}, m['type_code'] AS type_code,
               to_json({{'analyse': m['analyse'], 'patient': m['patient']}})::VARCHAR
                   AS payload_json,
               emis_le AS created_at, coalesce(m['lu'] = 'true', false) AS lu
        FROM {matched("alerte")}
    """,
}

INSERT_PATIENTS = WITH_STORED_PARENTS + _NEW_ROWS["patient"]
INSERT_PRACTITIONERS = WITH_STORED_PARENTS + _NEW_ROWS["professionnel"]
INSERT_FACILITIES = WITH_STORED_PARENTS + _NEW_ROWS["structure"]
INSERT_POSTS = WITH_STORED_PARENTS + _NEW_ROWS["situation_exercice"]
INSERT_CARE_TEAM = WITH_STORED_PARENTS + _NEW_ROWS["cercle_de_soin"]
INSERT_APPOINTMENTS = WITH_STORED_PARENTS + _NEW_ROWS["rendez_vous"]
INSERT_DOCUMENTS = WITH_STORED_PARENTS + _NEW_ROWS["document"]
INSERT_LAB_RESULTS = WITH_STORED_PARENTS + _NEW_ROWS["analyse_resultat"]
INSERT_ALERTS = WITH_STORED_PARENTS + _NEW_ROWS["alerte"]

APPLY_INSERT_FEED = f"""
WITH requests AS MATERIALIZED ({REQUESTS}),
     all_patients AS (FROM patient UNION ALL BY NAME ({_NEW_ROWS["patient"]})),
     all_practitioners AS (FROM professionnel UNION ALL BY NAME ({_NEW_ROWS["professionnel"]})),
     all_facilities AS ({FACILITIES} UNION ALL BY NAME ({_NEW_ROWS["structure"]}))
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS cible, count(*) AS n_requests, count(*) FILTER (NOT valid) AS n_invalid,
           count(*) FILTER (valid) - (SELECT count(DISTINCT request_id) FROM {matched(table)})
               AS n_unmatched,
           (SELECT count(*) FROM ({new_rows_sql})) AS n_inserted
    FROM requests r WHERE verbe = 'insert' AND r.cible = '{table}'
    """ for table, new_rows_sql in _NEW_ROWS.items()
)

INSERT_ATTENDEES = f"""
SELECT visit.id AS rdv_id, professionnel_id, count(DISTINCT patient_id) AS n_patients
FROM {PATIENTS_ATTENDING} visit JOIN cercle_de_soin USING (patient_id)
WHERE date_fin IS NULL AND professionnel_id IN (SELECT id FROM professionnel)
  AND list_contains(professionnel_ids, professionnel_id) IS NOT TRUE
GROUP BY ALL
"""
