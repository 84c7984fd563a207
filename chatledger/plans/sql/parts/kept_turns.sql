-- The rows of `turns` whose conversation can be built, with its key.
SELECT *, first_value(timestamp) OVER whole AS began, session || '_' || began AS record_key
FROM turns
WHERE session IS NOT NULL
WINDOW whole AS (PARTITION BY session, visit_no ORDER BY turn_index
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY NOT bool_or(timestamp IS NULL OR log_type IS NULL) OVER whole
