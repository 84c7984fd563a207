SELECT * FROM ({{batch_lines}})
