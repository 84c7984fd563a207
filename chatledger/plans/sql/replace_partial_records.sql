WITH turns AS ({{backfill_turns}}),
rebuilt AS (SELECT * EXCLUDE (turn_index) FROM ({{lines}})),
earlier AS ({{stored_lines}})
SELECT *, 'existing' AS source FROM earlier ANTI JOIN rebuilt USING (record_lookup_key)
UNION ALL SELECT *, 'replaced' FROM rebuilt SEMI JOIN earlier USING (record_lookup_key)
UNION ALL SELECT *, 'inserted' FROM rebuilt ANTI JOIN earlier USING (record_lookup_key)
