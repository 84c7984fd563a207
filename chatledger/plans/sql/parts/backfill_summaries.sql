-- The summaries that a backfill builds, whether or not the warehouse has them.
WITH turns AS ({{backfill_turns}}) SELECT * FROM ({{summaries}})
