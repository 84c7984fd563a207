SELECT file_path, line_no, session, message, event, sentiment_score, origin, ext_shopper_id, readable
FROM ({{archive_rows}})
WHERE log_type = 'conversation_request'
