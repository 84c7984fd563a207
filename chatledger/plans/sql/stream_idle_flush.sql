-- Messages close a conversation once they are the gap, the lateness and a second past its last row.
WITH timed AS (
    SELECT * REPLACE (
        least(event_time, make_timestamp(epoch_us(publish_time) // 1000000 * 1000000)) AS event_time)
    FROM ({{admitted_messages}})
),
silent AS (
    SELECT *, (SELECT epoch_us(max(publish_time)) FROM log_messages)
        - epoch_us(max(event_time) OVER (PARTITION BY session, visit_no))
        >= (900 + 300 + 1) * 1000000 AS by_message
    FROM ({{visit_turns}})
)
(WITH turns AS (FROM silent WHERE by_message) SELECT *, 'message' AS closed_by FROM ({{summaries}}))
UNION ALL
(WITH turns AS (FROM silent WHERE NOT by_message) SELECT *, 'clock' FROM ({{summaries}}))
