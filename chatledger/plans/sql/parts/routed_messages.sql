-- The topic's parsed messages with their status.
WITH raw AS (SELECT *, message_text AS text FROM log_messages)
SELECT *,
    epoch_us(publish_time) - epoch_us(event_time) AS lag_us,
    coalesce(reject_reason, CASE WHEN event_time IS NULL THEN 'bad_timestamp'
                                 WHEN lag_us > 300000000 THEN 'late' ELSE 'admitted' END) AS status
FROM ({{entries}})
