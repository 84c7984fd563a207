SELECT record_key, ext_shopper_id, lead(record_key) OVER in_order AS next_record_key,
    (epoch_us(lead(timestamp) OVER in_order) - epoch_us(timestamp)) // 1000000 AS seconds_to_next,
    count(*) OVER (PARTITION BY ext_shopper_id ORDER BY timestamp
        RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_week,
    escalated IS NOT TRUE AND coalesce(seconds_to_next >= 86400, true) AS resolved
FROM ({{contacts}})
WINDOW in_order AS (PARTITION BY ext_shopper_id ORDER BY timestamp, record_key)
