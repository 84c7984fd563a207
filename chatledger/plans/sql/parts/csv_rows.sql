-- The data rows of the export files, each as a map from header name to text.
WITH records AS (
    SELECT file_path, unnest(found) AS record, generate_subscripts(found, 1) AS row_no
    FROM (SELECT file_path, regexp_extract_all(file_text, '(?:"[^"]*"|[^"\n])+\n') AS found
          FROM export_files)
), split AS (
    SELECT file_path, row_no, list_transform(
        regexp_extract_all(record, '((?:"[^"]*")+|[^,"\n]*)[,\n]', 1),
        lambda text: nullif(
            CASE WHEN starts_with(text, '"') THEN replace(text[2:-2], '""', '"') ELSE text END, '')
    ) AS texts
    FROM records
)
SELECT body.file_path, body.row_no, map(header.texts, body.texts) AS fields
FROM split AS body JOIN split AS header ON header.file_path = body.file_path AND header.row_no = 1
WHERE body.row_no > 1
