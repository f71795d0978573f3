-- The months of the approvals cube.
-- Uses: approvals_deliveries
SELECT month, last_day(month_start) AS month_time, min(published_at) AS first_published
FROM approvals_deliveries
GROUP BY ALL
