SELECT record_lookup_key, timestamp, customer, agent, intent, event, sentiment_score,
    sentiment_magnitude, bool_or(fallback_trigger) AS fallback_trigger, match_confidence,
    count(*) AS copies
FROM ({{stored_lines}})
WHERE record_lookup_key IS NOT NULL
GROUP BY ALL
