WITH turns AS ({{stream_turns}}) SELECT * FROM ({{lines}})
