WITH arrivals AS (
    SELECT session AS session_id,
        CASE WHEN file_path < '2024/03/04' THEN 1 WHEN file_path < '2024/03/11' THEN 2 ELSE 3 END AS run
    FROM ({{archive_rows}})
)
SELECT *
FROM ({{batch_summaries}})
JOIN (SELECT session_id, min(run)::BIGINT AS first_run, max(run)::BIGINT AS last_run
      FROM arrivals GROUP BY session_id) USING (session_id)
