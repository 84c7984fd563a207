WITH stated AS (
    SELECT record_key, count(*) AS summaries, max(num_fallback_triggered) AS stated_fallbacks
    FROM analytic_records GROUP BY ALL
), counted AS (
    SELECT record_lookup_key, count(*) AS lines, count(*) FILTER ({{is_fallback}}) AS fallbacks,
        count(*) FILTER (fallback_trigger) AS triggers
    FROM conversation_records GROUP BY ALL
)
SELECT coalesce(record_key, record_lookup_key) AS record_key,
    CASE WHEN coalesce(record_key, record_lookup_key) IS NULL THEN 'null_key'
         WHEN summaries IS NULL THEN 'no_summary'
         WHEN lines IS NULL THEN 'no_lines'
         WHEN summaries > 1 THEN 'repeated'
         WHEN stated_fallbacks = fallbacks AND fallbacks = triggers THEN 'ok'
         ELSE 'mismatch' END AS status,
    coalesce(summaries, 0) AS summary_rows, coalesce(lines, 0) AS line_rows, stated_fallbacks,
    coalesce(fallbacks, 0) AS fallback_lines, coalesce(triggers, 0) AS trigger_lines
FROM stated FULL JOIN counted ON record_key IS NOT DISTINCT FROM record_lookup_key
