WITH timed AS (SELECT DISTINCT ON (message_id) * FROM ({{admitted_messages}}))
SELECT session, min(event_time) AS conversation_start,
    (list(event_time ORDER BY event_time) FILTER ({{is_fallback}}))[3] AS alert_time,
    coalesce(min(event_time) FILTER (intent = 'customer.support') <= alert_time, false)
        AS already_escalated
FROM ({{visits}})
GROUP BY session, visit_no
HAVING alert_time IS NOT NULL
