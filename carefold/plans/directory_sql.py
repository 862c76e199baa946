"""DuckDB SQL equivalents of the `directory` queries."""

from carefold.plans.lookups_sql import ENTITIES, FACILITIES
from carefold.plans.views_sql import V_SITUATION_EXERCICE

ENTITY_FACILITIES = f"""
SELECT e.id AS entity_id, e.siret, e.raison_sociale,
       f.id AS structure_id, f.nom AS structure_nom, f.identifiant
FROM {ENTITIES} e FULL JOIN {FACILITIES} f ON f.entite_juridique_id = e.id
"""

OPEN_POSTS = f"""
SELECT id, professionnel_id, pro_nom, pro_prenom, structure_id, structure_nom,
       mode_exercice_libelle, date_debut
FROM ({V_SITUATION_EXERCICE})
WHERE date_fin IS NULL
"""

PRACTITIONER_POST_HISTORY = f"""
SELECT id, professionnel_id, structure_id, structure_nom, date_debut, date_fin,
       (row_number() OVER career)::INT AS seq_no,
       lag(structure_id) OVER career AS previous_structure_id,
       (date_debut - lag(date_fin) OVER career)::INT AS gap_days
FROM ({V_SITUATION_EXERCICE})
WINDOW career AS (PARTITION BY professionnel_id ORDER BY date_debut NULLS LAST, id)
"""

FACILITY_STAFF = f"""
SELECT structure_id, professionnel_id, structure_nom, pro_nom, pro_prenom,
       count(*) AS n_posts, min(date_debut) AS first_start,
       count(*) > count(date_fin) AS is_current,
       CASE WHEN count(*) = count(date_fin) THEN max(date_fin) END AS last_end
FROM ({V_SITUATION_EXERCICE})
GROUP BY ALL
"""

MONTHLY_STAFFING = """
WITH covered AS (
    SELECT id, structure_id, professionnel_id,
           unnest(generate_series(greatest(date_debut, DATE '2023-01-01'),
                                  least(date_fin, DATE '2025-12-31'), INTERVAL 1 DAY)) AS worked
    FROM situation_exercice
    WHERE structure_id IS NOT NULL AND date_debut IS NOT NULL
)
SELECT structure_id, date_trunc('month', worked)::DATE AS month_start,
       count(DISTINCT id) AS n_posts, count(DISTINCT professionnel_id) AS n_practitioners,
       count(*) AS post_days
FROM covered
GROUP BY ALL
"""
