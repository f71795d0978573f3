-- The hourly health counts once every reply has been ingested.
-- Uses: reply_observations
SELECT date_trunc('hour', r.received_at) AS hour_start,
       count(DISTINCT message_id) FILTER (status = 'usable') AS usable,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'failed') AS failed,
       count(record_no) AS observations, count(record_no) - count(obs_value) AS missing_values
FROM replies r LEFT JOIN reply_observations USING (message_id)
GROUP BY ALL
