WITH turns AS ({{batch_turns}})
SELECT session AS session_id, record_key, count(*) AS log_rows, max(event_time) AS last_event_time,
    coalesce(last_event_time + INTERVAL 900 SECONDS > TIMESTAMP '2024-03-15', true) AS held_back
FROM ({{kept_turns}})
GROUP BY session, record_key
