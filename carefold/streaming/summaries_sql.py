"""DuckDB SQL equivalents of the final outputs of the `summaries` jobs."""

from carefold.plans.lookups_sql import RESULTS, utc_day

STREAM_FEED_TRAFFIC = f"""
SELECT {utc_day("emis_le")} AS sent_day, cible, count(*) AS n_requests,
       count(*) FILTER (delay > 3600) AS n_late, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT *, (epoch_us(recu_le) - epoch_us(emis_le)) / 1e6 AS delay FROM arrivage)
GROUP BY ALL
"""

STREAM_PATIENT_LAB_STATUS = f"""
SELECT patient_id, count(*) OVER history AS n_results,
       min(date_resultat) OVER history AS first_date, date_resultat AS last_date,
       id AS last_result_id, type_analyse_code AS last_analyse_code
FROM {RESULTS}
WHERE patient_id IS NOT NULL AND date_resultat IS NOT NULL
WINDOW history AS (PARTITION BY patient_id)
QUALIFY row_number() OVER (history ORDER BY date_resultat DESC, id DESC) = 1
"""

STREAM_MESSAGE_BURSTS = """
WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at))
                  OVER (PARTITION BY thread_id ORDER BY created_at, id) AS silence
    FROM msg_message WHERE thread_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800e6)
                  OVER (PARTITION BY thread_id ORDER BY created_at, id) AS burst
    FROM gaps
)
SELECT thread_id, min(created_at) AS burst_start, max(created_at) AS burst_end,
       count(*) AS n_messages, count(*) FILTER (sender_role = 'patient') AS n_from_patients
FROM numbered
GROUP BY thread_id, burst
"""
