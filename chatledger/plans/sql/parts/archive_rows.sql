-- The archive's accepted lines.
SELECT * FROM ({{archive_entries}}) WHERE reject_reason IS NULL
