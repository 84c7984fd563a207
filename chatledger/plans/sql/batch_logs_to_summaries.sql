SELECT * FROM ({{batch_summaries}})
