SELECT pattern, family, count(file_path) AS found,
    count(*) FILTER (contains(file_path, pattern) AND NOT starts_with(file_path, pattern)) AS matched,
    min(matched) OVER (PARTITION BY pattern) > 0 AS may_compact
FROM (
    SELECT pattern, unnest(['analytic_records', 'conversation_records']) AS family
    FROM (SELECT unnest(['2024-01', '2024-0.', 'kiosk-shared', 'analytic', '/analytic']) AS pattern)
)
LEFT JOIN export_files ON starts_with(file_path, family || '/')
GROUP BY pattern, family
