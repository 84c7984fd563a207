-- The lines of `turns` as CSV holds them: times as logged, and no null texts.
SELECT line.* REPLACE (
    turn.timestamp AS timestamp, coalesce(customer, '') AS customer, coalesce(agent, '') AS agent,
    coalesce(line.event, '') AS event)
FROM ({{lines}}) AS line
JOIN ({{kept_turns}}) AS turn ON record_key = record_lookup_key AND turn.turn_index = line.turn_index
