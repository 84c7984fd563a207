-- The bot's answers in `parsed_logs`, numbered within their session.
SELECT *, row_number() OVER so_far AS position, {{is_fallback}} AS is_fallback,
    lag(intent) OVER so_far AS intent_before, lead(intent) OVER so_far AS intent_after,
    {{instant}} AS instant
FROM parsed_logs
WHERE intent <> '' AND session IS NOT NULL AND timestamp IS NOT NULL
WINDOW so_far AS (PARTITION BY session ORDER BY timestamp, seq)
