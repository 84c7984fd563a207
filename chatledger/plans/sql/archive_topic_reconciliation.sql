WITH sightings AS (
    SELECT insert_id, instant, true AS archived FROM ({{archive_entries}})
    UNION ALL SELECT insert_id, instant, false FROM ({{routed_messages}})
), per_entry AS (
    SELECT min(instant)::DATE AS day,
        count(*) FILTER (archived) AS in_archive, count(*) FILTER (NOT archived) AS in_topic
    FROM sightings
    WHERE insert_id IS NOT NULL AND instant IS NOT NULL
    GROUP BY insert_id
)
SELECT day,
    count(*) FILTER (in_archive > 0 AND in_topic > 0) AS in_both,
    count(*) FILTER (in_topic = 0) AS archive_only,
    count(*) FILTER (in_archive = 0) AS topic_only,
    sum(greatest(in_archive - 1, 0))::BIGINT AS archive_repeats,
    sum(greatest(in_topic - 1, 0))::BIGINT AS topic_repeats
FROM per_entry
GROUP BY day
