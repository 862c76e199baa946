"""DuckDB SQL equivalents of the JSON Lines output of `exports`."""

from carefold.plans.lookups_sql import PATIENTS_ATTENDING, RESULTS
from carefold.plans.views_sql import V_RENDEZ_VOUS

EXPORT_RESULTS_JSON = (
    f"SELECT id, to_json(result)::VARCHAR AS json FROM {RESULTS} result"
)

SQL_SELECT_ANY = f"""
WITH lines AS (
    SELECT row_number() OVER (ORDER BY r.id, p.id) AS row_no,
           to_json(struct_pack(
               rdv_id := r.id,
               date_heure_debut :=
                   strftime(r.date_heure_debut AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
               type_rdv_libelle := r.type_rdv_libelle, structure_nom := r.structure_nom,
               nom := p.nom, prenom := p.prenom
           ))::VARCHAR AS json
    FROM ({V_RENDEZ_VOUS}) r
    JOIN {PATIENTS_ATTENDING} a ON a.id = r.id
    JOIN patient p ON p.id = a.patient_id
)
SELECT row_no, json, n_rows FROM (SELECT count(*) AS n_rows FROM lines) LEFT JOIN lines ON true
"""
