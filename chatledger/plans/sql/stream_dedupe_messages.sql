SELECT DISTINCT ON (message_text)
    insert_id, event_time, session, log_type, request_id, message, intent
FROM ({{admitted_messages}})
