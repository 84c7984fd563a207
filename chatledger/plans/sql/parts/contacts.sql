-- The conversations that have a start and a known shopper.
SELECT * FROM ({{fullest_summaries}})
WHERE timestamp IS NOT NULL AND ext_shopper_id NOT IN ('', 'undefined')
