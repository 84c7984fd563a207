SELECT * EXCLUDE (file_path, row_no) REPLACE ({{instant}} AS timestamp)
FROM ({{exported_summaries}}) ANTI JOIN analytic_records USING (record_key)
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY file_path, row_no) = 1
