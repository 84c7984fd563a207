WITH turns AS ({{flat_turns}}) SELECT * FROM ({{printed_lines}})
