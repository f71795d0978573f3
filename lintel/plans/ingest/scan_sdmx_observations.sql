-- The observations of the XML replies.
-- Uses: reply_observations
SELECT * EXCLUDE (request_id, received_at, content_type) RENAME (record_no AS obs_no)
FROM reply_observations
WHERE content_type = 'application/xml'
