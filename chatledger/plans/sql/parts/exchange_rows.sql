-- The earliest row of each type in an exchange, with the number of such rows.
SELECT *, count(*) OVER (PARTITION BY session, request_id, log_type) AS copies
FROM (SELECT *, {{instant}} AS instant FROM parsed_logs)
WHERE session IS NOT NULL AND request_id <> '' AND instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session, request_id, log_type ORDER BY instant, seq) = 1
