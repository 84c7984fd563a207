SELECT session, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS log_rows,
    count(*) FILTER ({{is_customer}}) AS conversation_depth,
    count(*) FILTER ({{is_fallback}}) AS num_fallback_triggered,
    bool_or(intent = 'customer.support') AS escalated,
    CASE WHEN bool_or(origin = 'BM') THEN 'BM' ELSE 'SITE' END AS origin
FROM (SELECT DISTINCT ON (message_id) * FROM ({{routed_messages}}))
WHERE status IN ('admitted', 'late') AND session IS NOT NULL AND log_type IS NOT NULL
GROUP BY session
