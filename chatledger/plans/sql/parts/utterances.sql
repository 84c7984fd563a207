-- The stored lines in which a customer said something, with the folded text.
SELECT *, trim(regexp_replace(lower(customer), '[ \t\r\n]+', ' ', 'g'), ' ') AS utterance
FROM ({{stored_lines}})
WHERE utterance <> ''
