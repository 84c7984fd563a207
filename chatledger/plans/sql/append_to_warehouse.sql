SELECT table_name, timestamp::DATE AS day, count(*) FILTER (is_old) AS rows_before,
    count(*) AS rows_after, count(DISTINCT record_key) AS keys_after
FROM (
    SELECT 'analytic_records' AS table_name, timestamp, record_key, true AS is_old
    FROM ({{stored_summaries}})
    UNION ALL SELECT 'analytic_records', timestamp, record_key, false FROM ({{batch_summaries}})
    UNION ALL SELECT 'conversation_records', timestamp, record_lookup_key, true FROM ({{stored_lines}})
    UNION ALL SELECT 'conversation_records', timestamp, record_lookup_key, false FROM ({{batch_lines}})
)
GROUP BY ALL
