WITH gaps AS (SELECT unnest([60, 300, 900, 1800, 3600, 14400])::BIGINT AS gap_seconds),
timed AS (
    SELECT session, seq, epoch(date_trunc('second', {{instant}})) AS at_second
    FROM parsed_logs
    WHERE session IS NOT NULL AND at_second IS NOT NULL
), spaced AS (
    SELECT *, at_second - lag(at_second) OVER (PARTITION BY session ORDER BY at_second, seq) AS idle
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (idle >= gap_seconds)
        OVER (PARTITION BY gap_seconds, session ORDER BY at_second, seq) AS splits
    FROM (SELECT *, unnest((SELECT list(gap_seconds) FROM gaps)) AS gap_seconds FROM spaced)
), visits AS (
    SELECT gap_seconds, session, splits, count(*) AS log_rows,
        max(at_second) - min(at_second) AS lasted
    FROM numbered
    GROUP BY ALL
)
SELECT gap_seconds, count(session) AS conversations,
    count(DISTINCT session) FILTER (splits > 0) AS split_sessions,
    max(log_rows) AS max_rows, avg(lasted) AS mean_seconds
FROM gaps LEFT JOIN visits USING (gap_seconds)
GROUP BY gap_seconds
