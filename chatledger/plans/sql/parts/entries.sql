-- The rows of `raw`, with the log entry in column `text` parsed.
WITH envelopes AS (
    SELECT *,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS entry,
        json_extract_string(entry, '$.insertId') AS insert_id,
        json_extract_string(entry, '$.trace') AS session,
        json_extract_string(entry, '$.timestamp') AS timestamp,
        json_extract_string(entry, '$.labels.type') AS log_type,
        json_extract_string(entry, '$.labels.request_id') AS request_id,
        regexp_extract(json_extract_string(entry, '$.textPayload'), '(?s)\{.*') AS raw_payload
    FROM raw
), bodies AS (
    SELECT *,
        CASE WHEN json_valid(raw_payload) THEN raw_payload END AS body,
        CASE WHEN log_type = 'dialogflow_request' THEN body END AS user_body,
        CASE WHEN log_type = 'conversation_request' THEN body END AS call_body,
        CASE WHEN log_type = 'conversation_response' THEN body END AS reply_body,
        CASE WHEN log_type = 'dialogflow_response' THEN raw_payload END AS agent_body
    FROM envelopes
), details AS (
    SELECT *,
        json_extract_string(user_body, '$.query_input') AS query_text,
        CASE WHEN json_valid(query_text) AND regexp_matches(query_text, '^\s*\{')
             THEN query_text END AS query_input,
        json_extract_string(call_body, '$.originalDetectIntentRequest.payload') AS caller,
        json_extract_string(call_body, '$.queryResult.sentimentAnalysisResult.queryTextSentiment')
            AS sentiment
    FROM bodies
)
SELECT *,
    CASE WHEN call_body IS NULL THEN coalesce(
        json_extract_string(query_input, '$.text.textInputs[0].text'),
        json_extract_string(reply_body, '$.fulfillmentMessages[0].text.text[0]'),
        regexp_extract(agent_body, 'speech: "([^"]*)"', 1), '') END AS message,
    coalesce(regexp_extract(agent_body, 'intent_name: "([^"]*)"', 1), '') AS intent,
    coalesce(json_extract_string(caller, '$.origin'), 'SITE') AS origin,
    coalesce(
        json_extract_string(query_input, '$.event.name'),
        json_extract_string(call_body, '$.queryResult.intent.displayName'),
        json_extract_string(reply_body, '$.followupEventInput.name'), '') AS event,
    coalesce(try_cast(regexp_extract(
        json_extract_string(sentiment, '$.score'), {{decimal_pattern}}, 1) AS DOUBLE), 0)
        AS sentiment_score,
    0::DOUBLE AS sentiment_magnitude,
    coalesce(try_cast(regexp_extract(
        regexp_extract(agent_body, 'score: ([^\n]*)\n', 1), {{decimal_pattern}}, 1) AS DOUBLE), 0)
        AS match_confidence,
    coalesce(CASE WHEN intent = 'User Feedback'
        THEN try_cast(regexp_extract(agent_body, '(?s)user feedback (.)', 1) AS BIGINT) END, 0)
        AS feedback_score,
    coalesce(nullif(substr(regexp_extract(json_extract_string(caller, '$.userId'), '^[^&]*'), 14),
                    'null'), 'undefined') AS ext_shopper_id,
    coalesce(query_input, call_body) IS NOT NULL AS readable,
    {{instant}} AS instant,
    date_trunc('second', instant) AS event_time,
    CASE
        WHEN entry IS NULL THEN 'bad_json'
        WHEN NOT (json_exists(entry, '$.timestamp') AND json_exists(entry, '$.trace')
                  AND json_exists(entry, '$.labels.type')
                  AND json_exists(entry, '$.labels.request_id'))
            OR raw_payload IS NULL
            OR user_body IS NOT NULL AND query_text IS NULL
            OR call_body IS NOT NULL
                AND (caller IS NULL OR json_extract_string(call_body, '$.queryResult') IS NULL)
            THEN 'missing_field'
        WHEN log_type = 'conversation_response' AND body IS NULL THEN 'bad_payload'
        WHEN '[]' IN (json_extract_string(query_input, '$.text.textInputs'),
                      json_extract_string(reply_body, '$.fulfillmentMessages'),
                      json_extract_string(reply_body, '$.fulfillmentMessages[0].text.text'))
            THEN 'empty_array'
        WHEN NOT regexp_matches(agent_body, 'intent_name: "[^"]*"') THEN 'missing_intent'
    END AS reject_reason
FROM details
