-- The transcript table, with times as plain UTC.
SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM conversation_records
