-- The observations of the usable replies of cube_messages.
-- Uses: all_reply_observations, replies
SELECT * EXCLUDE (of_states) FROM all_reply_observations WHERE NOT of_states
