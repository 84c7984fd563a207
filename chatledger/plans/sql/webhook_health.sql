WITH earliest AS ({{exchange_rows}}),
outcomes AS (
    SELECT coalesce(request.event, '') AS intent,
        CASE WHEN fault.seq IS NOT NULL THEN 'failed'
             WHEN reply.seq IS NOT NULL THEN 'answered' ELSE 'silent' END AS outcome,
        (epoch_us(reply.instant) - epoch_us(request.instant)) / 1000 AS took_ms
    FROM (FROM earliest WHERE log_type = 'conversation_request') AS request
    LEFT JOIN (FROM earliest WHERE log_type = 'conversation_response') AS reply
        USING (session, request_id)
    LEFT JOIN (FROM earliest WHERE log_type = 'dialogflow_fulfillment_error_response') AS fault
        USING (session, request_id)
)
SELECT intent, count(*) AS calls,
    count(*) FILTER (outcome = 'answered') AS answered,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'silent') AS silent,
    failed / calls AS failure_rate,
    avg(took_ms) FILTER (outcome = 'answered') AS mean_ms,
    max(took_ms) FILTER (outcome = 'answered') AS max_ms
FROM outcomes
GROUP BY intent
