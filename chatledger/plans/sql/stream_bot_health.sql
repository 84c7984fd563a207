SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(back) AS window_start,
    count(*) AS log_rows,
    count(*) FILTER (intent <> '') AS answers,
    count(*) FILTER ({{is_fallback}}) AS fallbacks,
    count(*) FILTER (intent = 'customer.support') AS escalations,
    count(*) FILTER (log_type = 'dialogflow_fulfillment_error_response') AS webhook_errors,
    fallbacks / nullif(answers, 0) AS fallback_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({{admitted_messages}}))
GROUP BY window_start
