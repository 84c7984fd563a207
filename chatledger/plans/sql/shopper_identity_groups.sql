WITH RECURSIVE appearances AS (
    SELECT DISTINCT session, ext_shopper_id
    FROM parsed_logs
    WHERE session <> '' AND ext_shopper_id NOT IN ('', 'undefined')
), links AS (
    SELECT ext_shopper_id AS one, min(ext_shopper_id) OVER (PARTITION BY session) AS other
    FROM appearances
), reach AS (
    SELECT ext_shopper_id, ext_shopper_id AS seed FROM appearances
    UNION
    SELECT other, seed
    FROM reach JOIN (FROM links UNION SELECT other, one FROM links) ON one = ext_shopper_id
    WHERE seed < other
), members AS (
    SELECT ext_shopper_id, min(seed) AS group_id FROM reach GROUP BY ext_shopper_id
)
SELECT *
FROM members
JOIN (SELECT group_id, count(DISTINCT ext_shopper_id) AS group_shoppers,
          count(DISTINCT session) AS group_sessions
      FROM members JOIN appearances USING (ext_shopper_id) GROUP BY group_id) USING (group_id)
