WITH turns AS ({{flat_turns}})
SELECT summary.* REPLACE (began AS timestamp)
FROM ({{summaries}}) AS summary
JOIN (SELECT session, min(timestamp) AS began FROM turns GROUP BY session) ON session = session_id
