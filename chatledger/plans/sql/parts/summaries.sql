-- One summary per conversation of `turns`.
SELECT * REPLACE ({{instant}} AS timestamp)
FROM (
    SELECT record_key, began AS timestamp, session AS session_id,
        count(*) FILTER (is_fallback) AS num_fallback_triggered,
        bool_or(intent = 'customer.support') AS escalated,
        CASE WHEN bool_or(origin = 'BM') THEN 'BM' ELSE 'SITE' END AS origin,
        count(*) FILTER (adds_depth) AS conversation_depth,
        coalesce(arg_max(feedback_score, turn_index) FILTER (feedback_score > 0), -1) AS csat,
        coalesce(printf('%.3f',
            list_reduce(list(coalesce(sentiment_score, 0) * sentiment_magnitude ORDER BY turn_index),
                        lambda total, term: total + term)
            / nullif(conversation_depth, 0))::DOUBLE + 0.0, 0) AS sentiment_score,
        coalesce(arg_max(ext_shopper_id, turn_index) FILTER (ext_shopper_id <> 'undefined'),
                 'undefined') AS ext_shopper_id
    FROM ({{kept_turns}})
    GROUP BY record_key, began, session, visit_no
)
