-- A full rebuild of the trailing totals, compared with what was published before July 2024.
-- Uses: approvals_deliveries, approvals_year_ends
WITH first_load AS (
    SELECT measure, sector, work_type, building_type, region_type, region, month, true AS loaded,
           last(obs_value ORDER BY published_at, obs_id) AS first_value
    FROM approvals_deliveries
    WHERE published_at < TIMESTAMP '2024-07-01'
    GROUP BY ALL
)
SELECT measure, sector, work_type, building_type, region_type, region, month, obs_value, year_end,
       CASE WHEN loaded IS NULL THEN 'new'
            WHEN bool_or(obs_value IS DISTINCT FROM first_value) OVER w THEN 'revised'
            ELSE 'kept' END AS outcome
FROM approvals_year_ends
LEFT JOIN first_load USING (measure, sector, work_type, building_type, region_type, region, month)
WINDOW w AS (PARTITION BY measure, sector, work_type, building_type, region_type, region
             ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
