-- Small-area approvals by area name on the full month grid, with trailing twelve-row totals.
-- Uses: current_approvals, codes
WITH cells AS (
    SELECT coalesce(label, region) AS area, measure, sector, work_type, building_type,
           month, month_start, CASE WHEN count(*) = 1 THEN min(obs_value) END AS obs_value
    FROM current_approvals LEFT JOIN codes ON dimension = 'REGION' AND code = region
    WHERE region_type = 'SA2'
    GROUP BY ALL
)
SELECT area, measure, sector, work_type, building_type, month, obs_value,
       CASE WHEN count(obs_value) OVER w = 12 THEN sum(obs_value) OVER w END AS year_end,
       last_day(month_start) AS month_time
FROM (SELECT DISTINCT area, measure, sector, work_type, building_type FROM cells)
CROSS JOIN (SELECT DISTINCT month, month_start FROM cells)
LEFT JOIN cells USING (area, measure, sector, work_type, building_type, month, month_start)
WINDOW w AS (PARTITION BY area, measure, sector, work_type, building_type
             ORDER BY month ROWS 11 PRECEDING)
