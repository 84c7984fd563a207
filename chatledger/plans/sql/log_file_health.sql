WITH raw AS (
    SELECT *, line_text AS text, {{is_log_file}} AS is_log_file,
        row_number() OVER (PARTITION BY is_log_file, line_text ORDER BY file_path, line_no) AS copy_no
    FROM log_lines
)
SELECT file_path, is_log_file, count(*) AS line_count, count(reject_reason) AS refused,
    count(*) FILTER (reject_reason IS NULL AND instant IS NULL) AS bad_times,
    count(*) FILTER (reject_reason IS NULL AND is_log_file AND copy_no > 1) AS repeats,
    min(instant) FILTER (reject_reason IS NULL) AS first_time,
    max(instant) FILTER (reject_reason IS NULL) AS last_time
FROM ({{entries}})
GROUP BY ALL
