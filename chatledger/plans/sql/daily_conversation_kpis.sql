SELECT CASE grouping(day, origin) WHEN 0 THEN 'day_origin' WHEN 1 THEN 'day' ELSE 'total' END AS level,
    day, origin, count(*) AS conversations,
    count(*) FILTER (conversation_depth > 0) AS engaged,
    count(*) FILTER (num_fallback_triggered > 0) AS with_fallback,
    count(*) FILTER (escalated) / nullif(count(*), 0) AS escalation_rate,
    avg(conversation_depth) AS mean_depth,
    count(*) FILTER (csat > 0) AS rated,
    avg(csat) FILTER (csat > 0) AS mean_csat,
    avg(sentiment_score::DECIMAL(18, 3)) AS mean_sentiment
FROM (SELECT *, timestamp::DATE AS day FROM ({{fullest_summaries}}) WHERE timestamp IS NOT NULL)
GROUP BY ROLLUP (day, origin)
