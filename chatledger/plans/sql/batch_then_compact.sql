WITH turns AS ({{batch_turns}})
SELECT * FROM ({{printed_lines}})
WHERE regexp_matches(record_lookup_key, '_2024-03-0[1-9][^_]*$')
