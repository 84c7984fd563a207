-- The topic's rows as the streaming job numbers them.
WITH timed AS ({{admitted_messages}}) SELECT * FROM ({{visit_turns}})
