WITH spans AS (
    SELECT min(timestamp) AS began, max(timestamp) AS ended
    FROM ({{stored_lines}})
    WHERE record_lookup_key IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY record_lookup_key
), entrances AS (
    SELECT greatest(began, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY))) AS moment
    FROM spans
), crowds AS (
    SELECT moment, (SELECT count(*) FROM spans WHERE moment BETWEEN began AND ended) AS active
    FROM entrances
)
SELECT moment::DATE AS day, count(*) AS conversations, max(active) AS peak,
    first(moment ORDER BY active DESC, moment) AS peak_time
FROM crowds
GROUP BY day
