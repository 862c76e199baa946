"""DuckDB SQL equivalents of the `messaging` queries."""

from carefold.plans.lookups_sql import (
    ALERTS,
    FACILITIES,
    RECIPIENTS,
    THREADS,
    json_members,
)

MESSAGE_RECIPIENTS = f"""
SELECT r.id AS message_id, pos, thread_id, t.sujet, r.created_at, sender_role,
       coalesce((SELECT nom FROM professionnel WHERE id = r.sender_pro_id),
                (SELECT nom FROM patient WHERE id = r.sender_patient_id)) AS sender_nom,
       r.role AS recipient_role,
       coalesce((SELECT nom FROM professionnel WHERE id = r.pro_id),
                (SELECT nom FROM patient WHERE id = r.patient_id)) AS recipient_nom,
       r.lu
FROM {RECIPIENTS} r JOIN {THREADS} t ON t.id = r.thread_id
"""

THREAD_REPLY_TIMES = """
SELECT m.id AS message_id, m.thread_id, r.id AS reply_id, r.sender_pro_id AS reply_pro_id,
       (epoch_us(r.created_at) - epoch_us(m.created_at)) // 1000000 AS wait_seconds
FROM msg_message m
LEFT JOIN (SELECT * FROM msg_message WHERE sender_role = 'professionnel') r
       ON r.thread_id = m.thread_id AND r.created_at >= m.created_at
      AND (r.created_at, r.id) > (m.created_at, m.id)
WHERE m.sender_role = 'patient' AND m.thread_id IS NOT NULL AND m.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.created_at, r.id) = 1
"""

ALERT_PAYLOAD_MEMBERS = f"""
SELECT id AS alert_id, key AS member_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       CASE WHEN type = 'VARCHAR' THEN text END AS text_value
FROM {json_members(ALERTS, "payload_json")}
"""

PRACTITIONER_UNREAD_ALERTS = f"""
WITH members AS ({ALERT_PAYLOAD_MEMBERS})
SELECT id, cible_pro_id, created_at,
       (SELECT text_value FROM members WHERE alert_id = a.id AND member_name = 'patient')
           AS patient_nom,
       (SELECT text_value FROM members WHERE alert_id = a.id AND member_name = 'analyse')
           AS analyse_code,
       row_number() OVER (PARTITION BY cible_pro_id
                          ORDER BY created_at DESC NULLS LAST, id DESC)::INT AS inbox_no
FROM {ALERTS} a
WHERE NOT lu AND cible_pro_id IN (SELECT id FROM professionnel)
"""

FACILITY_ALERT_BACKLOG = f"""
SELECT f.id AS structure_id, f.nom AS structure_nom, count(a.id) AS n_alerts,
       count(*) FILTER (lu) AS n_read, count(*) FILTER (NOT lu) AS n_unread,
       first(a.id ORDER BY created_at, a.id) FILTER (NOT lu AND created_at IS NOT NULL)
           AS oldest_unread_id,
       min(created_at) FILTER (NOT lu) AS oldest_unread_at
FROM {FACILITIES} f LEFT JOIN {ALERTS} a ON a.cible_struct_id = f.id
GROUP BY ALL
"""
