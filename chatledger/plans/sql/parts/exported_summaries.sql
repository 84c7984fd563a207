-- The typed data rows of the exported summaries.
SELECT file_path, row_no,
    fields['record_key'] AS record_key,
    fields['timestamp'] AS timestamp,
    fields['session_id'] AS session_id,
    try_cast(fields['num_fallback_triggered'] AS BIGINT) AS num_fallback_triggered,
    try_cast(fields['escalated'] AS BOOLEAN) AS escalated,
    fields['origin'] AS origin,
    try_cast(fields['conversation_depth'] AS BIGINT) AS conversation_depth,
    try_cast(fields['csat'] AS BIGINT) AS csat,
    try_cast(fields['sentiment_score'] AS DOUBLE) AS sentiment_score,
    fields['ext_shopper_id'] AS ext_shopper_id
FROM ({{csv_rows}})
WHERE starts_with(file_path, 'analytic_records/')
