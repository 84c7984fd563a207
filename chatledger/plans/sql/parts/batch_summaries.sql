-- The batch job's summaries.
WITH turns AS ({{batch_turns}}) SELECT * FROM ({{summaries}})
