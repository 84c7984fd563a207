WITH answers AS (
    SELECT *, epoch(date_trunc('second', instant))::BIGINT AS at_second,
        min(position) FILTER (intent = 'customer.support') OVER (PARTITION BY session) AS asked
    FROM ({{answers}})
)
SELECT session,
    count(*) FILTER (position < asked) AS answers_before,
    count(*) FILTER (position < asked AND is_fallback) AS fallbacks_before,
    arg_max(intent, position) FILTER (position < asked AND NOT is_fallback) AS last_topic,
    max(at_second) FILTER (position = asked) - max(at_second) FILTER (position = 1)
        AS seconds_to_escalate,
    count(*) FILTER (position > asked) AS answers_after
FROM answers
WHERE asked IS NOT NULL
GROUP BY session
