SELECT file_path, line_no, session, message, event
FROM ({{archive_rows}})
WHERE log_type = 'conversation_response'
