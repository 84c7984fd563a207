-- Whether the row is a request other than the widget's own greeting.
(contains(log_type, 'request') AND NOT starts_with(log_type, 'request')
 AND event IS DISTINCT FROM 'WELCOME' AND message IS DISTINCT FROM 'hi')
