WITH turns AS ({{stream_turns}})
SELECT record_key, 1::BIGINT AS summary_rows, count(*) AS line_rows,
    count(*) FILTER (adds_depth) AS conversation_depth,
    count(DISTINCT epoch_us(publish_time) < epoch_us(TIMESTAMP '2024-03-11')) = 2 AS spans_stop
FROM ({{kept_turns}})
GROUP BY record_key
