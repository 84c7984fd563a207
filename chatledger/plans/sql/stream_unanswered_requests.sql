WITH usable AS (SELECT * FROM ({{admitted_messages}}) WHERE session IS NOT NULL AND request_id <> '')
SELECT session, request_id, event_time AS asked_at, min(message) AS utterance
FROM usable AS request
WHERE log_type = 'dialogflow_request' AND NOT EXISTS (
    SELECT 1 FROM usable AS answer
    WHERE answer.log_type = 'dialogflow_response'
        AND answer.session = request.session AND answer.request_id = request.request_id
        AND answer.event_time BETWEEN request.event_time AND request.event_time + INTERVAL 30 SECONDS)
GROUP BY ALL
