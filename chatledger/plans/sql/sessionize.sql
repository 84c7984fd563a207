WITH timed AS (SELECT *, date_trunc('second', {{instant}}) AS event_time FROM parsed_logs)
SELECT session, visit_no, min(event_time) AS window_start,
    max(event_time) + INTERVAL 900 SECONDS AS window_end, count(*) AS log_rows,
    session || '_' || min(timestamp) AS record_key
FROM ({{visits}})
GROUP BY session, visit_no
