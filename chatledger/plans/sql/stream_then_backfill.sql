WITH streamed AS ({{stream_summaries}}),
turns AS ({{backfill_turns}}),
finished AS (
    SELECT record_key FROM ({{kept_turns}})
    GROUP BY record_key
    HAVING max(event_time) + INTERVAL 900 SECONDS <= TIMESTAMP '2024-03-15'
)
SELECT *, 'stream' AS source FROM streamed
UNION ALL
SELECT *, 'backfill'
FROM ({{summaries}}) SEMI JOIN finished USING (record_key) ANTI JOIN streamed USING (record_key)
