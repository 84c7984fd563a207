SELECT * FROM ({{stream_summaries}})
