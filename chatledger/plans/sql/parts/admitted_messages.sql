-- The topic's messages that are valid and on time.
SELECT * FROM ({{routed_messages}}) WHERE status = 'admitted'
