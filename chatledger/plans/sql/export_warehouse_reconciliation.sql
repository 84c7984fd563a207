WITH in_files AS (
    SELECT * EXCLUDE (file_path, row_no) REPLACE ({{instant}} AS timestamp)
    FROM ({{exported_summaries}})
), in_table AS (
    SELECT * REPLACE (nullif(record_key, '') AS record_key, nullif(session_id, '') AS session_id,
                      nullif(origin, '') AS origin, nullif(ext_shopper_id, '') AS ext_shopper_id)
    FROM ({{stored_summaries}})
), counts AS (
    SELECT record_key, count(*) FILTER (is_file) AS file_rows, count(*) FILTER (NOT is_file) AS table_rows
    FROM (SELECT record_key, true AS is_file FROM in_files UNION ALL SELECT record_key, false FROM in_table)
    WHERE record_key IS NOT NULL
    GROUP BY record_key
)
SELECT record_key,
    CASE WHEN table_rows = 0 THEN 'file_only'
         WHEN file_rows = 0 THEN 'table_only'
         WHEN record_key IN (SELECT record_key FROM (FROM in_files INTERSECT FROM in_table)) THEN 'match'
         ELSE 'differs' END AS status,
    file_rows, table_rows
FROM counts
