"""DuckDB SQL equivalents of the `networks` queries."""

from carefold.plans.lookups_sql import PATIENTS_ATTENDING, RECIPIENTS, cohort

SHARED_PATIENT_PAIRS = """
WITH links AS (
    SELECT patient_id, professionnel_id, count(*) OVER (PARTITION BY professionnel_id) AS caseload
    FROM cercle_de_soin WHERE patient_id IS NOT NULL GROUP BY patient_id, professionnel_id
)
SELECT a.professionnel_id AS first_pro_id, b.professionnel_id AS second_pro_id,
       count(*) AS n_shared, count(*) / (max(a.caseload + b.caseload) - count(*)) AS overlap
FROM links a JOIN links b USING (patient_id)
WHERE a.professionnel_id < b.professionnel_id
GROUP BY ALL
"""

# Propagate the minimum ID along edges (a, b). `links` must include both directions and self-loops.
_LOWEST_REACHABLE = """
lowest (node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.label)
    FROM lowest changed JOIN links ON a = changed.node JOIN recurring.lowest old ON old.node = b
    WHERE changed.label < old.label
    GROUP BY b
)
"""

DUPLICATE_PATIENT_CLUSTERS = f"""
WITH RECURSIVE keyed AS (
    SELECT id, regexp_replace(ins, '[^0-9]', '', 'g') AS digits, date_naissance,
           nullif(lower(trim(nom, ' ' || chr(160))), '') AS nom,
           nullif(lower(trim(prenom, ' ' || chr(160))), '') AS prenom
    FROM patient
), links (a, b) AS MATERIALIZED (
    SELECT id, id FROM patient
    UNION SELECT x.id, y.id FROM keyed x JOIN keyed y USING (digits) WHERE length(digits) = 15
    UNION SELECT x.id, y.id FROM keyed x JOIN keyed y USING (nom, prenom, date_naissance)
), {_LOWEST_REACHABLE}
SELECT node AS patient_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
FROM lowest
"""

CARE_NETWORKS = f"""
WITH RECURSIVE ties AS (
    SELECT DISTINCT patient_id, professionnel_id FROM cercle_de_soin
    WHERE date_fin IS NULL AND patient_id IS NOT NULL AND professionnel_id IS NOT NULL
), links (a, b) AS MATERIALIZED (
    SELECT DISTINCT x.professionnel_id, y.professionnel_id
    FROM ties x JOIN ties y USING (patient_id)
), {_LOWEST_REACHABLE}, sizes AS (
    SELECT label, count(DISTINCT node) AS n_practitioners, count(DISTINCT patient_id) AS n_patients
    FROM lowest JOIN ties ON professionnel_id = node GROUP BY label
)
SELECT node AS professionnel_id, label AS network_id, n_practitioners, n_patients
FROM lowest JOIN sizes USING (label)
"""

CONTACT_HOPS = f"""
WITH RECURSIVE contacts (a, b) AS MATERIALIZED (
    SELECT DISTINCT x.patient_id, y.patient_id
    FROM {PATIENTS_ATTENDING} x JOIN {PATIENTS_ATTENDING} y USING (id)
    WHERE x.patient_id <> y.patient_id
), reached (patient_id, hops, source_id) USING KEY (patient_id) AS (
    SELECT patient_id, 0, patient_id FROM {cohort("AF-003")}
    UNION ALL
    SELECT b, min(hops) + 1, min(source_id)
    FROM reached JOIN contacts ON a = patient_id
    WHERE b NOT IN (SELECT patient_id FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached
"""

PRACTITIONER_CENTRALITY = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT sender_pro_id AS a, pro_id AS b,
           count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY sender_pro_id) AS part
    FROM {RECIPIENTS} WHERE sender_pro_id <> pro_id GROUP BY sender_pro_id, pro_id
), ranks (step, node, score) AS (
    SELECT 0, a, 1 / count(*) OVER () FROM (SELECT a FROM links UNION SELECT b FROM links)
    UNION ALL
    SELECT step + 1, node,
           0.15 / count(*) OVER () + 0.85 * (
               coalesce(received, 0)
               + sum(IF(node IN (SELECT a FROM links), 0, score)) OVER () / count(*) OVER ())
    FROM ranks
    LEFT JOIN (SELECT b, sum(score * part) AS received FROM ranks JOIN links ON a = node GROUP BY b)
           ON b = node
    WHERE step < 20
)
SELECT node AS professionnel_id, score FROM ranks WHERE step = 20
"""
