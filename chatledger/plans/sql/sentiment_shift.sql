WITH readings AS (
    SELECT DISTINCT record_lookup_key, timestamp, sentiment_score AS score
    FROM ({{stored_lines}})
    WHERE sentiment_magnitude > 0
        AND record_lookup_key IS NOT NULL AND timestamp IS NOT NULL AND sentiment_score IS NOT NULL
), moves AS (
    SELECT *, lag(score) OVER (PARTITION BY record_lookup_key ORDER BY timestamp, score) - score AS fall
    FROM readings
)
SELECT record_lookup_key, count(*) AS readings,
    first(score ORDER BY timestamp, score) AS first_score,
    last(score ORDER BY timestamp, score) AS last_score,
    last_score - first_score AS shift,
    greatest(max(fall), 0) AS worst_drop,
    first(timestamp ORDER BY fall DESC, timestamp) FILTER (fall > 0) AS drop_time
FROM moves
GROUP BY record_lookup_key
HAVING count(*) >= 2
