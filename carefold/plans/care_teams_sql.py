"""DuckDB SQL equivalents of the `care_teams` queries."""

from carefold.plans.lookups_sql import CONDITIONS, RESULTS, labels

PATIENT_CARE_TEAM = f"""
SELECT c.id, c.patient_id, c.professionnel_id, who.nom AS pro_nom, who.prenom AS pro_prenom,
       part.libelle AS role_libelle, illness.code AS pathologie_code,
       illness.libelle AS pathologie_libelle, c.date_debut, c.date_fin
FROM cercle_de_soin c
JOIN patient ON patient.id = c.patient_id
JOIN professionnel who ON who.id = c.professionnel_id
JOIN {labels("tre_role_cercle")} part ON part.code = c.role_code
LEFT JOIN {CONDITIONS} illness ON illness.id = c.pathologie_id
"""

PRACTITIONER_CASELOAD = """
SELECT c.professionnel_id, c.patient_id, p.nom AS patient_nom, p.prenom AS patient_prenom,
       count(*) AS n_memberships,
       coalesce(string_agg(DISTINCT role_code, ',' ORDER BY role_code), '') AS roles,
       count(*) > count(date_fin) AS is_open
FROM cercle_de_soin c JOIN patient p ON p.id = c.patient_id
WHERE c.professionnel_id IN (SELECT id FROM professionnel)
GROUP BY ALL
"""

CONDITION_COHORTS = f"""
SELECT illness.code, c.patient_id, p.nom, p.prenom, min(date_debut) AS followed_since,
       count(*) > count(date_fin) AS is_open
FROM cercle_de_soin c
JOIN patient p ON p.id = c.patient_id
JOIN {CONDITIONS} illness ON illness.id = c.pathologie_id
WHERE illness.code IS NOT NULL
GROUP BY ALL
"""

PATIENTS_WITHOUT_CARE_TEAM = """
SELECT id, nom, prenom, EXISTS (FROM cercle_de_soin WHERE patient_id = p.id) AS ever_followed
FROM patient p
WHERE EXISTS (FROM analyse_resultat WHERE patient_id = p.id)
  AND NOT EXISTS (FROM cercle_de_soin WHERE patient_id = p.id AND date_fin IS NULL)
"""

CARE_TEAM_AT_RESULT = f"""
SELECT r.id AS result_id, c.id AS membership_id, r.patient_id, r.date_resultat,
       c.professionnel_id, c.role_code,
       coalesce(c.professionnel_id = r.prescripteur_id, false) AS is_prescriber
FROM {RESULTS} r JOIN cercle_de_soin c USING (patient_id)
WHERE r.date_resultat BETWEEN c.date_debut AND coalesce(c.date_fin, r.date_resultat)
"""

CARE_COVERAGE_PERIODS = """
WITH used AS (
    SELECT id, patient_id, date_debut, coalesce(date_fin, DATE 'infinity') AS date_fin
    FROM cercle_de_soin
    WHERE patient_id IS NOT NULL AND date_debut <= coalesce(date_fin, date_debut)
), starts AS (
    SELECT DISTINCT patient_id, date_debut AS period_start FROM used u
    WHERE NOT EXISTS (FROM used e WHERE e.patient_id = u.patient_id
                      AND e.date_debut < u.date_debut AND e.date_fin >= u.date_debut - 1)
), periods AS (
    SELECT u.patient_id, period_start, nullif(max(date_fin), DATE 'infinity') AS period_end,
           count(*) AS n_memberships
    FROM used u ASOF JOIN starts s ON u.patient_id = s.patient_id AND date_debut >= period_start
    GROUP BY ALL
)
SELECT *, (period_start - lag(period_end) OVER (PARTITION BY patient_id ORDER BY period_start)
           - 1)::INT AS gap_days
FROM periods
"""

_CASELOADS = """
SELECT id AS professionnel_id, profession_code,
       (SELECT count(DISTINCT patient_id) FROM cercle_de_soin c
        WHERE c.professionnel_id = who.id AND date_fin IS NULL) AS caseload
FROM professionnel who
WHERE profession_code IS NOT NULL
"""

ABOVE_AVERAGE_CASELOADS = f"""
SELECT *, avg(caseload) OVER (PARTITION BY profession_code) AS profession_mean
FROM ({_CASELOADS})
QUALIFY caseload > profession_mean
"""

CASELOAD_RANKING = f"""
SELECT *, (row_number() OVER placed)::INT AS place, (rank() OVER tied)::INT AS tied_rank,
       (dense_rank() OVER tied)::INT AS level_rank, (ntile(4) OVER placed)::INT AS quartile,
       percent_rank() OVER tied AS relative_rank, cume_dist() OVER tied AS share_at_least
FROM ({_CASELOADS})
WINDOW tied AS (PARTITION BY profession_code ORDER BY caseload DESC),
       placed AS (PARTITION BY profession_code ORDER BY caseload DESC, professionnel_id)
"""
