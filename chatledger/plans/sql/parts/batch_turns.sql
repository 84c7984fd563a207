-- The archive's rows, numbered with one conversation per session id.
SELECT *, 1 AS visit_no, {{is_fallback}} AS is_fallback, {{is_customer}} AS adds_depth,
    row_number() OVER (PARTITION BY session ORDER BY {{content_order}}) AS turn_index
FROM ({{archive_rows}})
