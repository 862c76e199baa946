"""DuckDB SQL equivalents of the queries in `patients`."""

from carefold.plans.lookups_sql import PATIENTS_ATTENDING, RECIPIENTS, RESULTS, utc_day

FIRST_PATIENTS = """
SELECT * EXCLUDE (ins) FROM patient QUALIFY row_number() OVER (ORDER BY id) <= 20 ORDER BY id
"""

PATIENT_PAGE = """
SELECT row_number() OVER (ORDER BY date_naissance DESC NULLS LAST, nom NULLS LAST, id) AS place,
       * EXCLUDE (ins)
FROM patient
QUALIFY place BETWEEN 101 AND 150
"""

PATIENT_NAME_SEARCH = r"""
SELECT * EXCLUDE (ins),
       coalesce(nom LIKE 'Bal%', false) AS has_prefix,
       coalesce(nom ILIKE '%ré%' OR prenom ILIKE '%ré%', false) AS has_fragment,
       coalesce(regexp_matches(nom, '\p{L}-\p{L}'), false) AS is_compound
FROM patient
WHERE date_naissance BETWEEN DATE '1940-01-01' AND DATE '2005-12-31'
  AND (has_prefix OR has_fragment OR is_compound)
"""


def _normalize_name_sql(column: str) -> str:
    replaced = f"replace(replace({column}, chr(160), ' '), chr(8217), '''')"
    return f"nullif(trim(regexp_replace({replaced}, ' +', ' ', 'g'), ' '), '')"


NORMALISE_PATIENT_IDENTITY = f"""
SELECT id, upper({_normalize_name_sql("nom")}) AS nom_clean, lower({_normalize_name_sql("prenom")}) AS prenom_clean,
       regexp_extract(nom_clean, '^[^-]*') AS first_surname,
       nullif(regexp_replace(ins, '[^0-9]', '', 'g'), '') AS ins_digits,
       coalesce(length(ins_digits) = 15, false) AS ins_complete,
       lpad(right(ins_digits, 4), 15, '*') AS ins_masked
FROM patient
"""

PATIENT_TIMELINE = f"""
WITH events (patient_id, kind, source_id, event_at, code) AS (
    SELECT patient_id, 'document', id, created_at, type_document_code FROM document_medical
    UNION SELECT sender_patient_id, 'message', id, created_at, sender_role FROM msg_message
    UNION SELECT patient_id, 'rendez_vous', id, date_heure_debut, type_rdv_code
          FROM {PATIENTS_ATTENDING}
    UNION SELECT patient_id, 'resultat', id, date_resultat::TIMESTAMP AT TIME ZONE 'UTC',
                 type_analyse_code
          FROM analyse_resultat
)
SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_at, kind, source_id)::INT
          AS seq_no
FROM events
WHERE patient_id IS NOT NULL AND event_at IS NOT NULL
"""

PATIENT_SUMMARY = f"""
WITH team AS (
    SELECT DISTINCT c.patient_id, who.id AS member_id, who.nom
    FROM cercle_de_soin c JOIN professionnel who ON who.id = c.professionnel_id
    WHERE c.date_fin IS NULL
)
SELECT p.id AS patient_id,
       (SELECT count(*) FROM team t WHERE t.patient_id = p.id) AS team_size,
       coalesce((SELECT string_agg(t.nom, '; ' ORDER BY member_id) FROM team t
                 WHERE t.patient_id = p.id), '') AS team_names,
       (SELECT count(DISTINCT a.id) FROM {PATIENTS_ATTENDING} a WHERE a.patient_id = p.id)
           AS n_appointments,
       (SELECT count(*) FROM document_medical d WHERE d.patient_id = p.id) AS n_documents,
       (SELECT count(DISTINCT r.id) FROM analyse_resultat r WHERE r.patient_id = p.id) AS n_results,
       (SELECT max(date_resultat) FROM analyse_resultat r WHERE r.patient_id = p.id)
           AS last_result_date,
       (SELECT count(DISTINCT m.id) FROM {RECIPIENTS} m WHERE m.patient_id = p.id AND NOT m.lu)
           AS n_unread_messages
FROM patient p
"""

_RESULT_YEARS = f"""
SELECT patient_id, year(date_resultat)::INT AS activity_year FROM {RESULTS}
WHERE patient_id IS NOT NULL AND date_resultat IS NOT NULL
"""
_DOCUMENT_YEARS = f"""
SELECT patient_id, year({utc_day("created_at")})::INT AS activity_year FROM document_medical
"""

PATIENTS_WITH_RESULTS_AND_DOCUMENTS = f"""
SELECT patient_id, activity_year, count(*) AS n_matched
FROM ({_RESULT_YEARS} INTERSECT ALL {_DOCUMENT_YEARS})
GROUP BY ALL
"""

PATIENTS_WITH_UNDOCUMENTED_RESULTS = f"""
SELECT patient_id, activity_year, count(*) AS n_excess,
       NOT EXISTS (FROM ({_DOCUMENT_YEARS}) d
                   WHERE d.patient_id = r.patient_id AND d.activity_year = r.activity_year)
           AS no_document
FROM ({_RESULT_YEARS} EXCEPT ALL {_DOCUMENT_YEARS}) r
GROUP BY patient_id, activity_year
"""
