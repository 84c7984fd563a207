WITH turns AS ({{corrected_turns}}) SELECT * FROM ({{summaries}})
