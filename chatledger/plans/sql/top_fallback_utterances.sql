SELECT row_number() OVER (ORDER BY count(DISTINCT record_lookup_key) DESC, utterance) AS position,
    utterance, count(DISTINCT record_lookup_key) AS conversations, max(timestamp) AS last_seen
FROM ({{utterances}})
WHERE fallback_trigger AND record_lookup_key IS NOT NULL
GROUP BY utterance
QUALIFY position <= 100
