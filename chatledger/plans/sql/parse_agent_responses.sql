SELECT file_path, line_no, session, intent, message, match_confidence, feedback_score
FROM ({{archive_rows}})
WHERE log_type = 'dialogflow_response'
