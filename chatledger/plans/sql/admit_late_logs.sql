SELECT message_id, status,
    CASE WHEN status IN ('admitted', 'late') THEN session END AS session,
    CASE WHEN status IN ('admitted', 'late') THEN event_time END AS event_time,
    CASE WHEN status IN ('admitted', 'late') THEN lag_us END AS lag_us
FROM ({{routed_messages}})
