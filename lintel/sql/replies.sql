-- The distinct messages of cube_messages.
-- Uses: all_replies
SELECT * EXCLUDE (of_states) FROM all_replies WHERE NOT of_states
