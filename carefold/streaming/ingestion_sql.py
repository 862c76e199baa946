"""DuckDB SQL equivalents of the final outputs of the `ingestion` jobs."""

from carefold.jobs.alerts_sql import RAISE_LAB_ALERTS
from carefold.jobs.inserts_sql import INSERT_LAB_RESULTS, WITH_STORED_PARENTS, matched
from carefold.plans.lookups_sql import ALERTS
from carefold.plans.views_sql import V_ANALYSE_RESULTAT

STREAM_INGEST_LAB_RESULTS = f"""
{WITH_STORED_PARENTS}
SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN n IS NULL THEN 'unmatched' ELSE 'inserted' END
           AS outcome,
       coalesce(n, 0) AS n_rows
FROM requests
LEFT JOIN (SELECT request_id, count(*) AS n FROM {matched("analyse_resultat")} GROUP BY ALL)
    USING (request_id)
WHERE verbe = 'insert' AND cible = 'analyse_resultat'
"""

STREAM_LAB_ALERTS = f"""
SELECT result_id, cible_pro_id, type_code, payload_json, lu FROM ({RAISE_LAB_ALERTS})
"""

STREAM_RESULTS_INTO_MODEL = f"""
WITH streamed AS MATERIALIZED (
    SELECT prescripteur_id, date_resultat, emis_le
    FROM ({INSERT_LAB_RESULTS}) JOIN (SELECT DISTINCT id AS request_id, emis_le FROM arrivage)
        USING (request_id)
), results AS (
    SELECT prescripteur_id, count(*) AS n_results, count(emis_le) AS n_streamed,
           max(date_resultat) AS last_result_date
    FROM (FROM streamed UNION ALL BY NAME FROM ({V_ANALYSE_RESULTAT}))
    GROUP BY ALL
), unread AS (
    SELECT prescripteur_id, count(*) AS n_unread, max(emis_le) AS last_unread_at
    FROM (SELECT prescripteur_id, emis_le FROM streamed
          UNION ALL SELECT cible_pro_id, created_at FROM {ALERTS} WHERE NOT lu)
    GROUP BY ALL
)
SELECT results.*, coalesce(n_unread, 0) AS n_unread, last_unread_at
FROM results LEFT JOIN unread USING (prescripteur_id)
"""
