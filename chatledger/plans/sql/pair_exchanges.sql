WITH earliest AS ({{exchange_rows}})
SELECT session, request_id, request.instant AS asked_at, request.message AS utterance,
    answer.instant AS answered_at, answer.intent, answer.message AS reply, answer.match_confidence,
    epoch_us(answer.instant) - epoch_us(request.instant) AS latency_us,
    coalesce(request.copies, 0) AS requests, hook.copies IS NOT NULL AS used_webhook
FROM (FROM earliest WHERE log_type = 'dialogflow_request') AS request
FULL JOIN (FROM earliest WHERE log_type = 'dialogflow_response') AS answer USING (session, request_id)
LEFT JOIN (FROM earliest WHERE log_type = 'conversation_request') AS hook USING (session, request_id)
