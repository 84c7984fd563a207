-- The order of parsed rows, which have no arrival number.
timestamp,
CASE log_type WHEN 'dialogflow_request' THEN 1 WHEN 'conversation_request' THEN 2
              WHEN 'conversation_response' THEN 3 WHEN 'dialogflow_response' THEN 4 ELSE 5 END,
log_type, request_id NULLS FIRST, raw_payload
