"""DuckDB SQL equivalents of the jobs in `patients`."""

from carefold.plans.lookups_sql import (
    CONDITIONS,
    ENTITIES,
    FACILITIES,
    PATIENTS_ATTENDING,
    RECIPIENTS,
    RESULTS,
    cohort,
)
from carefold.plans.networks_sql import DUPLICATE_PATIENT_CLUSTERS

MERGE_DUPLICATE_PATIENTS = f"""
WITH clusters AS MATERIALIZED ({DUPLICATE_PATIENT_CLUSTERS}),
referring (table_name, row_id, pos, patient_id, rest_of_key) AS (
    SELECT 'patient', id, 0, id, NULL::VARCHAR FROM patient
    UNION ALL SELECT 'cercle_de_soin', id, 0, patient_id,
        professionnel_id || ' ' || pathologie_id || ' ' || date_debut || ' ' || role_code
        FROM cercle_de_soin
    UNION ALL SELECT 'rdv_patient', id, pos, patient_id, id::VARCHAR FROM {PATIENTS_ATTENDING}
    UNION ALL SELECT 'message_destinataire', id, pos, patient_id, id::VARCHAR FROM {RECIPIENTS}
    UNION ALL SELECT 'document', id, 0, patient_id, NULL FROM document_medical
    UNION ALL SELECT 'analyse_resultat', id, 0, patient_id, NULL FROM {RESULTS}
    UNION ALL SELECT 'message', id, 0, sender_patient_id, NULL FROM msg_message
)
SELECT table_name, row_id, pos, patient_id AS old_patient_id, cluster_id AS new_patient_id,
       CASE WHEN table_name = 'patient' THEN 'merged'
            WHEN rest_of_key IS NULL OR row_number() OVER holders = 1 THEN 'moved'
            ELSE 'dropped' END AS effect
FROM referring JOIN clusters USING (patient_id)
WINDOW holders AS (
    PARTITION BY table_name, cluster_id, rest_of_key ORDER BY patient_id != cluster_id, row_id, pos)
QUALIFY patient_id != cluster_id
"""

EXTRACT_COHORT_MODEL = f"""
WITH members AS (SELECT id FROM patient WHERE id IN {cohort("AF-003")}),
teams AS (FROM cercle_de_soin WHERE patient_id IN (FROM members)),
visits AS (FROM {PATIENTS_ATTENDING} WHERE patient_id IN (FROM members)),
files AS (FROM document_medical WHERE patient_id IN (FROM members)),
results AS (FROM {RESULTS} WHERE patient_id IN (FROM members)),
received AS (FROM {RECIPIENTS} WHERE patient_id IN (FROM members)),
messages AS (
    SELECT *, (sender_patient_id IN (FROM members)) IS TRUE AS is_own FROM msg_message
    WHERE sender_patient_id IN (FROM members) OR id IN (SELECT id FROM received)
), places AS (
    FROM {FACILITIES}
    WHERE id IN (SELECT structure_id FROM visits UNION SELECT auteur_struct_id FROM files
                 UNION SELECT laboratoire_id FROM results)
), kept (table_name, row_id, pos, reason) AS (
    SELECT 'patient', id, 0, 'cohort' FROM members
    UNION ALL SELECT 'cercle_de_soin', id, 0, 'dependant' FROM teams
    UNION ALL SELECT 'rdv_patient', id, pos, 'dependant' FROM visits
    UNION ALL SELECT 'document', id, 0, 'dependant' FROM files
    UNION ALL SELECT 'analyse_resultat', id, 0, 'dependant' FROM results
    UNION ALL SELECT 'message_destinataire', id, pos, 'dependant' FROM received
    UNION ALL SELECT DISTINCT 'rendez_vous', id, 0, 'parent' FROM visits
    UNION ALL SELECT DISTINCT 'msg_thread', thread_id, 0, 'parent' FROM messages
        WHERE thread_id IS NOT NULL
    UNION ALL SELECT 'structure', id, 0, 'parent' FROM places
    UNION ALL SELECT 'entite_juridique', id, 0, 'parent' FROM {ENTITIES}
        WHERE id IN (SELECT entite_juridique_id FROM places)
    UNION ALL SELECT 'pathologie', id, 0, 'parent' FROM {CONDITIONS}
        WHERE id IN (SELECT pathologie_id FROM teams)
    UNION ALL SELECT 'professionnel', id, 0, 'parent' FROM professionnel
        WHERE id IN (SELECT professionnel_id FROM teams UNION SELECT auteur_prof_id FROM files
                     UNION SELECT prescripteur_id FROM results
                     UNION SELECT sender_pro_id FROM messages UNION SELECT pro_id FROM received)
)
SELECT *, false AS cleared FROM kept
UNION ALL
SELECT 'message', id, 0, IF(is_own, 'dependant', 'parent'),
       NOT is_own AND (sender_patient_id IN (SELECT id FROM patient)) IS TRUE
FROM messages
"""
