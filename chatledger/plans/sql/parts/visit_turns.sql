-- The rows of `timed`, numbered with sessions split at idle gaps.
SELECT *, {{is_fallback}} AS is_fallback, {{is_customer}} AS adds_depth,
    row_number() OVER (PARTITION BY session, visit_no ORDER BY {{content_order}}) AS turn_index
FROM ({{visits}})
