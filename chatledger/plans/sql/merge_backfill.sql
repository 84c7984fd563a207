SELECT *, 'existing' AS source FROM ({{stored_summaries}})
UNION ALL
SELECT *, 'backfill' FROM ({{backfill_summaries}}) ANTI JOIN analytic_records USING (record_key)
