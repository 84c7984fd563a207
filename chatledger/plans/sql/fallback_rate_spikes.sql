WITH days AS (
    SELECT timestamp::DATE AS day, count(*) AS answers, count(*) FILTER ({{is_fallback}}) AS fallbacks
    FROM (SELECT DISTINCT record_lookup_key, timestamp, intent FROM ({{stored_lines}}))
    WHERE timestamp IS NOT NULL AND intent <> ''
    GROUP BY day
)
SELECT *, fallbacks / answers AS rate,
    sum(fallbacks) OVER week_before / sum(answers) OVER week_before AS baseline,
    (rate - baseline) / nullif(sqrt(baseline * (1 - baseline) / answers), 0) AS z,
    coalesce(z > 3, false) AS spike
FROM days
WINDOW week_before AS (ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
