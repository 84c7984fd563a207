WITH batched AS ({{batch_summaries}}),
streamed AS ({{stream_summaries}}),
per_session AS (
    SELECT session_id, count(*) AS records, sum(conversation_depth)::BIGINT AS stream_depth
    FROM streamed GROUP BY session_id
)
SELECT session_id,
    CASE WHEN records IS NULL THEN 'batch_only'
         WHEN record_key IS NULL THEN 'stream_only'
         WHEN records > 1 THEN 'split'
         WHEN session_id IN (SELECT session_id FROM (FROM batched INTERSECT FROM streamed)) THEN 'equal'
         ELSE 'differs' END AS status,
    conversation_depth AS batch_depth, coalesce(records, 0) AS stream_records, stream_depth
FROM batched FULL JOIN per_session USING (session_id)
