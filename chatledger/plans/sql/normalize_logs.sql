SELECT file_path, line_no, session, message, intent, origin, timestamp, event, log_type, request_id,
    sentiment_score, sentiment_magnitude, match_confidence, feedback_score, ext_shopper_id, raw_payload
FROM ({{archive_rows}})
