-- The streaming job's summaries, once every conversation has closed.
WITH turns AS ({{stream_turns}}) SELECT * FROM ({{summaries}})
