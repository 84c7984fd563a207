SELECT session, 'bad_session' AS reject_reason, count(*) AS log_rows,
    count(*) - count(timestamp) AS null_timestamps, count(*) - count(log_type) AS null_log_types
FROM parsed_logs
GROUP BY session
HAVING session IS NULL OR null_timestamps > 0 OR null_log_types > 0
