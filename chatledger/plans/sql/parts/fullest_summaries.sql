-- Per key, the stored summary of greatest depth.
SELECT * FROM ({{stored_summaries}})
WHERE record_key IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY record_key ORDER BY
    conversation_depth DESC NULLS LAST, timestamp DESC NULLS LAST, session_id DESC NULLS LAST,
    num_fallback_triggered DESC NULLS LAST, escalated DESC NULLS LAST, origin DESC NULLS LAST,
    csat DESC NULLS LAST, sentiment_score DESC NULLS LAST, ext_shopper_id DESC NULLS LAST)
