SELECT *
FROM ({{fullest_summaries}})
JOIN (SELECT record_key, count(*) AS copies FROM analytic_records GROUP BY ALL) USING (record_key)
JOIN (SELECT record_key, count(*) AS versions
      FROM (SELECT DISTINCT * FROM analytic_records) GROUP BY ALL) USING (record_key)
