WITH contacts AS ({{contacts}}),
favourites AS (
    SELECT ext_shopper_id, intent AS top_intent
    FROM contacts JOIN conversation_records ON record_lookup_key = record_key
    WHERE intent <> ''
    GROUP BY ext_shopper_id, intent
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ext_shopper_id ORDER BY count(DISTINCT record_key) DESC, intent)
)
SELECT ext_shopper_id, count(*) AS conversations, count(*) FILTER (escalated) AS escalations,
    count(*) FILTER (origin = 'BM') AS bm_conversations,
    sum(coalesce(num_fallback_triggered, 0))::BIGINT AS fallbacks,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    last(csat ORDER BY timestamp, record_key) FILTER (csat > 0) AS last_csat, top_intent
FROM contacts LEFT JOIN favourites USING (ext_shopper_id)
GROUP BY ext_shopper_id, top_intent
