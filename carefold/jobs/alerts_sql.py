"""DuckDB SQL equivalent of the `alerts` job."""

from carefold.plans.lookups_sql import RESULTS

RAISE_LAB_ALERTS = f"""
SELECT r.id AS result_id,
       (SELECT coalesce(max(id), 0) FROM alerte) + row_number() OVER (ORDER BY r.id) AS id,
       'ANALYSE_RESULTAT' AS type_code, prescripteur_id AS cible_pro_id,
       NULL::BIGINT AS cible_struct_id,
       to_json({{'analyse': type_analyse_code, 'patient': p.nom}})::VARCHAR AS payload_json,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at, false AS lu
FROM {RESULTS} r JOIN patient p ON p.id = r.patient_id
WHERE prescripteur_id IN (SELECT id FROM professionnel)
"""
