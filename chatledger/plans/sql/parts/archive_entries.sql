-- The parsed lines of the archive's log files.
WITH raw AS (SELECT *, line_text AS text FROM log_lines WHERE {{is_log_file}})
SELECT * FROM ({{entries}})
