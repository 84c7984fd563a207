SELECT summary.* REPLACE (began AS timestamp), line_rows
FROM ({{batch_summaries}}) AS summary
JOIN (SELECT session, min(timestamp) AS began, count(*) AS line_rows
      FROM ({{archive_rows}}) GROUP BY session) ON session = session_id
