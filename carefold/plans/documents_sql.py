"""DuckDB SQL equivalents of the `documents` queries."""

from carefold.plans.lookups_sql import FACILITIES, cohort
from carefold.plans.views_sql import V_DOCUMENT

COHORT_DOCUMENTS = f"""
SELECT id, patient_id, created_at, type_doc_libelle, titre, uri, auteur_pro_nom, auteur_struct_nom
FROM ({V_DOCUMENT})
WHERE patient_id IN {cohort("AF-001")}
  AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

DOCUMENT_AUTHORS = f"""
SELECT d.id,
       CASE WHEN p.id IS NOT NULL THEN 'professionnel'
            WHEN f.id IS NOT NULL THEN 'structure' ELSE 'inconnu' END AS author_kind,
       CASE WHEN p.id IS NULL THEN f.nom
            WHEN coalesce(p.prenom, p.nom) IS NOT NULL THEN concat_ws(' ', p.prenom, p.nom)
       END AS author_name,
       CASE WHEN titre <> '' THEN titre ELSE string_split(uri, '/')[-1] END AS display_title
FROM document_medical d
LEFT JOIN professionnel p ON p.id = d.auteur_prof_id
LEFT JOIN {FACILITIES} f ON f.id = d.auteur_struct_id
"""
