SELECT * FROM ({{batch_summaries}})
WHERE timestamp >= TIMESTAMP '2024-03-04' AND timestamp < TIMESTAMP '2024-03-11'
