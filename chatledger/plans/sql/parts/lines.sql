-- One transcript line per row of `turns`.
SELECT record_key AS record_lookup_key, turn_index, {{instant}} AS timestamp,
    CASE WHEN {{is_customer}} THEN message ELSE '' END AS customer,
    CASE WHEN {{is_customer}} THEN '' ELSE message END AS agent,
    intent, event, sentiment_score, sentiment_magnitude,
    coalesce(lead(is_fallback) OVER so_far, first_value(is_fallback) OVER so_far) AS fallback_trigger,
    match_confidence
FROM ({{kept_turns}})
WINDOW so_far AS (PARTITION BY session, visit_no ORDER BY turn_index)
