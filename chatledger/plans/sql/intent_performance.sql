WITH answers AS (
    SELECT record_lookup_key AS record_key, timestamp, intent, max(match_confidence) AS confidence
    FROM conversation_records
    WHERE record_lookup_key IS NOT NULL AND intent <> ''
    GROUP BY ALL
), matches AS (
    SELECT intent, count(*) AS answers, avg(confidence) AS mean_confidence,
        count(*) FILTER (confidence < 0.7) AS unsure, count(DISTINCT record_key) AS conversations
    FROM answers
    GROUP BY intent
), endings AS (
    SELECT intent, count(*) AS summarised, count(*) FILTER (escalated) / count(*) AS escalation_rate,
        avg(csat) FILTER (csat > 0) AS mean_csat
    FROM (SELECT DISTINCT record_key, intent FROM answers)
    JOIN ({{fullest_summaries}}) USING (record_key)
    GROUP BY intent
)
SELECT * REPLACE (coalesce(summarised, 0) AS summarised) FROM matches LEFT JOIN endings USING (intent)
