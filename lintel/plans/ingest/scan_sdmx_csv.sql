-- The observations of the CSV replies.
-- Uses: reply_observations
SELECT * EXCLUDE (request_id, received_at, content_type)
FROM reply_observations
WHERE content_type = 'text/csv'
