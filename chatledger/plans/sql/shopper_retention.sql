WITH weeks AS (
    SELECT ext_shopper_id, date_trunc('week', timestamp)::DATE AS monday,
        min(monday) OVER (PARTITION BY ext_shopper_id) AS cohort_week
    FROM ({{stored_summaries}})
    WHERE timestamp IS NOT NULL AND ext_shopper_id NOT IN ('', 'undefined')
), cohorts AS (
    SELECT cohort_week, (monday - cohort_week) // 7 AS week_offset,
        count(DISTINCT ext_shopper_id) AS shoppers
    FROM weeks
    GROUP BY ALL
)
SELECT *, first_value(shoppers) OVER (PARTITION BY cohort_week ORDER BY week_offset) AS cohort_size,
    shoppers / cohort_size AS retention
FROM cohorts
