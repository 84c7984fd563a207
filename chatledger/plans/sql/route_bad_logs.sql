SELECT file_path, line_no, reject_reason, line_text
FROM ({{archive_entries}})
WHERE reject_reason IS NOT NULL
