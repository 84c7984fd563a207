SELECT session, min(position) AS first_position, count(*) AS streak_length,
    first(instant ORDER BY position) AS started_at,
    first(intent_before ORDER BY position) AS intent_before,
    last(intent_after ORDER BY position) AS intent_after
FROM (SELECT *, position - row_number() OVER (PARTITION BY session ORDER BY position) AS island
      FROM ({{answers}}) WHERE is_fallback)
GROUP BY session, island
HAVING count(*) >= 2
