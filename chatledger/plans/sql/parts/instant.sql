-- The instant of the text column `timestamp`; null if it is malformed.
CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
          AND timestamp NOT LIKE '0000%'
     THEN try_cast(left(rtrim(timestamp, 'Z'), 26) AS TIMESTAMP) END
