SELECT * EXCLUDE (file_path, row_no) FROM ({{exported_summaries}}) WHERE contains(file_path, '2024-01')
