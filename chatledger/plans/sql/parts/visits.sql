-- The rows of `timed`, with the number of their conversation within the session.
WITH seconds AS (
    SELECT session, event_time,
        event_time - lag(event_time) OVER (PARTITION BY session ORDER BY event_time) AS idle
    FROM (SELECT DISTINCT session, event_time FROM timed WHERE event_time IS NOT NULL)
), numbered AS (
    SELECT session, event_time,
        count(*) FILTER (idle IS NULL OR idle >= INTERVAL 900 SECONDS)
            OVER (PARTITION BY session ORDER BY event_time) AS visit_no
    FROM seconds
)
SELECT * FROM timed JOIN numbered USING (session, event_time)
