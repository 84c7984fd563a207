-- The archive's rows as the backfill numbers them.
WITH timed AS ({{archive_rows}}) SELECT * FROM ({{visit_turns}})
