"""DuckDB SQL equivalents of the `agenda` queries."""

from carefold.plans.lookups_sql import (
    FACILITIES,
    PATIENTS_ATTENDING,
    PRACTITIONERS_ATTENDING,
    utc_day,
)
from carefold.plans.views_sql import V_RENDEZ_VOUS

FACILITY_AGENDA = f"""
SELECT id, structure_id, structure_nom, type_rdv_libelle, date_heure_debut, date_heure_fin, lieu,
       (date_heure_debut AT TIME ZONE 'Europe/Paris')::DATE AS local_day,
       row_number() OVER (PARTITION BY structure_id, local_day ORDER BY date_heure_debut, id)::INT
           AS slot_no
FROM ({V_RENDEZ_VOUS})
WHERE structure_id IN (SELECT id FROM {FACILITIES})
  AND date_heure_debut >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND date_heure_debut < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

APPOINTMENT_PARTICIPANTS = f"""
SELECT a.id AS rdv_id, 'patient' AS kind, p.id AS person_id, nom, prenom, date_heure_debut
FROM {PATIENTS_ATTENDING} a JOIN patient p ON p.id = a.patient_id
UNION
SELECT a.id, 'professionnel', p.id, nom, prenom, date_heure_debut
FROM {PRACTITIONERS_ATTENDING} a JOIN professionnel p ON p.id = a.professionnel_id
"""

OVERLAPPING_APPOINTMENTS = f"""
WITH bookings (kind, person_id, id, starts, ends) AS (
    SELECT 'patient', patient_id, id, date_heure_debut, date_heure_fin FROM {PATIENTS_ATTENDING}
    UNION
    SELECT 'professionnel', professionnel_id, id, date_heure_debut, date_heure_fin
    FROM {PRACTITIONERS_ATTENDING}
)
SELECT kind, person_id, a.id AS first_id, b.id AS second_id,
       greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end
FROM bookings a JOIN bookings b USING (kind, person_id)
WHERE a.id < b.id AND a.starts < a.ends AND b.starts < b.ends
  AND a.starts < b.ends AND b.starts < a.ends
"""

FACILITY_APPOINTMENT_LOAD = """
WITH timed AS (
    SELECT *, ceil((epoch_us(date_heure_fin) - epoch_us(date_heure_debut)) / 60e6)::BIGINT AS span
    FROM rendez_vous WHERE date_heure_fin > date_heure_debut
)
SELECT structure_id, count(*) AS n_appointments,
       count(*) FILTER (list_max(patient_ids) IS NULL) AS n_without_patient,
       sum(span)::BIGINT AS total_minutes, min(span) AS min_minutes, max(span) AS max_minutes,
       avg(span) AS mean_minutes, geomean(span) AS typical_minutes
FROM timed
GROUP BY structure_id
HAVING count(*) >= 10
"""

APPOINTMENT_SUBTOTALS = f"""
SELECT ['facility_type', 'facility', 'type', 'all'][1 + grouping(r.structure_id, r.type_rdv_code)]
           AS level,
       r.structure_id, r.type_rdv_code,
       count(DISTINCT r.id) AS n_appointments, count(DISTINCT a.patient_id) AS n_patients
FROM rendez_vous r LEFT JOIN {PATIENTS_ATTENDING} a ON a.id = r.id
GROUP BY CUBE (r.structure_id, r.type_rdv_code)
"""

FACILITY_DAILY_TREND = f"""
WITH daily AS (
    SELECT structure_id, {utc_day("date_heure_debut")} AS start_day, count(*) AS n_appointments
    FROM rendez_vous WHERE structure_id IS NOT NULL AND date_heure_debut IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(n_appointments) OVER by_day)::BIGINT AS running_total,
       sum(n_appointments) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS last_7_days,
       avg(n_appointments) OVER (by_day ROWS 2 PRECEDING) AS mean_last_3
FROM daily
WINDOW by_day AS (PARTITION BY structure_id ORDER BY start_day)
"""

FACILITY_PEAK_OCCUPANCY = """
WITH used AS (
    SELECT id, structure_id, date_heure_debut AS starts, date_heure_fin AS ends FROM rendez_vous
    WHERE structure_id IS NOT NULL AND date_heure_fin > date_heure_debut
), at_each_start AS (
    SELECT structure_id, a.id, a.starts, count(*) AS running
    FROM used a JOIN used b USING (structure_id)
    WHERE b.starts <= a.starts AND a.starts < b.ends
    GROUP BY ALL
)
SELECT structure_id, count(*) AS n_appointments, max(running) AS peak,
       first(starts ORDER BY running DESC, starts) AS peak_at
FROM at_each_start
GROUP BY structure_id
"""
