-- Each current approvals figure with the total of the twelve calendar months that end there.
-- Uses: current_approvals
SELECT *, CASE WHEN count(obs_value) OVER w = 12 THEN sum(obs_value) OVER w END AS year_end
FROM current_approvals
WINDOW w AS (PARTITION BY measure, sector, work_type, building_type, region_type, region
             ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
