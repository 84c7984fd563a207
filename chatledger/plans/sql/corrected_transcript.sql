WITH turns AS ({{corrected_turns}})
SELECT * REPLACE (
    fallback_trigger AND turn_index < count(*) OVER (PARTITION BY record_lookup_key)
        AS fallback_trigger)
FROM ({{lines}})
