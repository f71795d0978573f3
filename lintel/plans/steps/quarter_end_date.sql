-- The quarters of the activity cube.
-- Uses: activity_deliveries
SELECT quarter, last_day(quarter_start + INTERVAL 2 MONTH) AS quarter_time,
       min(published_at) AS first_published
FROM activity_deliveries
GROUP BY ALL
