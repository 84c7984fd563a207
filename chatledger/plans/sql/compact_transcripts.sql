SELECT fields['record_lookup_key'] AS record_lookup_key,
    row_number() OVER (PARTITION BY record_lookup_key ORDER BY file_path, row_no) AS turn_index,
    fields['timestamp'] AS timestamp,
    fields['customer'] AS customer,
    fields['agent'] AS agent,
    fields['intent'] AS intent,
    fields['event'] AS event,
    try_cast(fields['sentiment_score'] AS DOUBLE) AS sentiment_score,
    try_cast(fields['sentiment_magnitude'] AS DOUBLE) AS sentiment_magnitude,
    try_cast(fields['fallback_trigger'] AS BOOLEAN) AS fallback_trigger,
    try_cast(fields['match_confidence'] AS DOUBLE) AS match_confidence
FROM ({{csv_rows}})
WHERE starts_with(file_path, 'conversation_records/') AND contains(file_path, '2024-01')
