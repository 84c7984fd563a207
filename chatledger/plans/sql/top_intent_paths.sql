WITH journeys AS (
    SELECT string_agg(intent, ' > ' ORDER BY position)
            FILTER (intent IS DISTINCT FROM intent_before) AS intent_path,
        arg_max(feedback_score, position) FILTER (feedback_score > 0) AS rating
    FROM ({{answers}})
    GROUP BY session
)
SELECT row_number() OVER (ORDER BY count(*) DESC, intent_path) AS position,
    intent_path, count(*) AS sessions, avg(rating) AS mean_csat
FROM journeys
GROUP BY intent_path
HAVING count(*) >= 2
QUALIFY position <= 50
