-- The batch job's transcript lines.
WITH turns AS ({{batch_turns}}) SELECT * FROM ({{lines}})
