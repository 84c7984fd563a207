SELECT lateness_seconds,
    count(*) FILTER (lag_us > lateness_seconds * 1000000) AS late_messages,
    late_messages / nullif(count(lag_us), 0) AS late_share,
    count(DISTINCT session) FILTER (lag_us > lateness_seconds * 1000000) AS sessions_affected
FROM (SELECT unnest([10, 60, 300, 900, 3600, 86400])::BIGINT AS lateness_seconds)
LEFT JOIN ({{routed_messages}}) ON status IN ('admitted', 'late')
GROUP BY lateness_seconds
