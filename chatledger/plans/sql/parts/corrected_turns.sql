-- The archive's rows, read and numbered with every correction switched on.
SELECT * REPLACE (
        coalesce(message, json_extract_string(call_body, '$.queryResult.queryText')) AS message,
        coalesce(try_cast(regexp_extract(
            json_extract_string(sentiment, '$.magnitude'), {{decimal_pattern}}, 1) AS DOUBLE), 0)
            AS sentiment_magnitude),
    1 AS visit_no,
    contains(intent, 'Fallback') AS is_fallback,
    {{is_customer}} AND log_type <> 'conversation_request' AS adds_depth,
    row_number() OVER (PARTITION BY session ORDER BY instant NULLS LAST, {{content_order}})
        AS turn_index
FROM ({{archive_rows}})
