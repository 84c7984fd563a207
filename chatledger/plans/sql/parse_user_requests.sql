SELECT file_path, line_no, session, message, event, readable
FROM ({{archive_rows}})
WHERE log_type = 'dialogflow_request'
