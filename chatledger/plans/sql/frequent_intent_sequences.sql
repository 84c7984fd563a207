WITH RECURSIVE answers AS MATERIALIZED (SELECT session, position, intent FROM ({{answers}})),
everyone AS (SELECT count(DISTINCT session) AS total FROM answers),
matches AS (
    SELECT DISTINCT []::VARCHAR[] AS intents, session, 0::BIGINT AS reached, 0::BIGINT AS sessions
    FROM answers
    UNION ALL
    SELECT * FROM (
        SELECT list_append(intents, intent) AS longer, session, min(position),
            count(*) OVER (PARTITION BY list_append(intents, intent)) AS shared_by
        FROM matches JOIN answers USING (session)
        WHERE position > reached
        GROUP BY intents, intent, session
    )
    WHERE shared_by >= 10 AND shared_by * 100 >= (SELECT total FROM everyone)
)
SELECT DISTINCT array_to_string(intents, ' > ') AS pattern, len(intents) AS pattern_length, sessions,
    sessions / (SELECT total FROM everyone) AS support
FROM matches
WHERE len(intents) >= 2
