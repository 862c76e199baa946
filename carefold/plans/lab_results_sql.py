"""DuckDB SQL equivalents of the `lab_results` queries."""

from carefold.plans.lookups_sql import PATIENTS_ATTENDING, RESULTS, cohort, utc_day
from carefold.plans.views_sql import V_ANALYSE_RESULTAT

COHORT_LAB_RESULTS = f"""
SELECT id, patient_id, patient_nom, date_resultat, type_analyse_libelle, resume_texte,
       prescripteur_nom, labo_nom
FROM ({V_ANALYSE_RESULTAT})
WHERE patient_id IN {cohort("AF-003")}
  AND date_resultat >= DATE '2024-01-01' AND date_resultat < DATE '2025-07-01'
"""

LATEST_RESULT_PER_ANALYSIS = """
SELECT DISTINCT ON (patient_id, type_analyse_code)
       patient_id, type_analyse_code, id AS result_id, date_resultat, laboratoire_id, resume_texte
FROM analyse_resultat
WHERE patient_id IS NOT NULL AND type_analyse_code IS NOT NULL
ORDER BY date_resultat DESC NULLS LAST, id DESC
"""

LATEST_RESULT_BEFORE_APPOINTMENT = f"""
WITH visits AS (
    SELECT DISTINCT id AS rdv_id, patient_id, {utc_day("date_heure_debut")} AS visited
    FROM {PATIENTS_ATTENDING} WHERE patient_id IS NOT NULL AND date_heure_debut IS NOT NULL
)
SELECT rdv_id, v.patient_id, r.id AS result_id, type_analyse_code, date_resultat,
       (visited - date_resultat)::INT AS days_before
FROM visits v
LEFT JOIN analyse_resultat r ON r.patient_id = v.patient_id AND date_resultat < visited
QUALIFY row_number()
        OVER (PARTITION BY rdv_id, v.patient_id ORDER BY date_resultat DESC, r.id DESC) = 1
"""

RESULT_INTERVALS = f"""
SELECT id, patient_id, type_analyse_code, date_resultat, (row_number() OVER series)::INT AS seq_no,
       (date_resultat - lag(date_resultat) OVER series)::INT AS days_since_previous,
       (lead(date_resultat) OVER series - date_resultat)::INT AS days_to_next,
       min(date_resultat) OVER series AS first_date, max(date_resultat) OVER series AS last_date,
       nth_value(id, 2) OVER series AS second_id
FROM {RESULTS}
WHERE patient_id IS NOT NULL AND type_analyse_code IS NOT NULL AND date_resultat IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, type_analyse_code ORDER BY date_resultat, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

LAB_TURNAROUND = f"""
SELECT laboratoire_id, count(*) AS n_results, count(*) FILTER (delay < 0) AS n_negative,
       avg(delay) AS mean_days, stddev_samp(delay) AS stddev_days,
       quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.9) AS p90_days
FROM (SELECT laboratoire_id, date_resultat - date_prelevement AS delay FROM {RESULTS})
WHERE delay IS NOT NULL
GROUP BY laboratoire_id
"""

RESULTS_BY_AGE_BAND = f"""
WITH aged AS (
    SELECT r.*, date_naissance,
           strftime(date_resultat, '%Y%m%d')::INT - strftime(date_naissance, '%Y%m%d')::INT AS apart
    FROM {RESULTS} r JOIN patient p ON p.id = r.patient_id
    WHERE date_resultat IS NOT NULL
)
SELECT date_trunc('month', date_resultat)::DATE AS month_start,
       CASE WHEN apart >= 0 THEN least(apart // 100000 * 10, 90) END AS age_band,
       count(*) AS n_results, count(DISTINCT patient_id) AS n_patients,
       count(*) FILTER (isodow(date_resultat) IN (6, 7)) AS n_weekend
FROM aged
GROUP BY ALL
"""
