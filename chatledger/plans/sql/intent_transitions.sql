WITH answers AS ({{answers}})
SELECT from_intent, to_intent, count(*) AS transitions, count(DISTINCT session) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_intent) AS share
FROM (SELECT session, intent_before AS from_intent, intent AS to_intent FROM answers
      UNION ALL SELECT session, intent, NULL FROM answers WHERE intent_after IS NULL)
GROUP BY from_intent, to_intent
