-- Approved value per dwelling, monthly and over the trailing year.
-- Uses: current_approvals
SELECT sector, work_type, building_type, region_type, region, month,
       u.obs_value AS dwelling_units, v.obs_value AS jobs_value,
       CASE WHEN u.obs_value > 0 THEN v.obs_value / u.obs_value END AS unit_value,
       CASE WHEN count(*) OVER w = 12 AND sum(u.obs_value) OVER w > 0
            THEN sum(v.obs_value) OVER w / sum(u.obs_value) OVER w END AS year_end_unit_value
FROM current_approvals u
JOIN current_approvals v USING (sector, work_type, building_type, region_type, region, month)
WHERE u.measure = '1' AND v.measure = '2' AND u.obs_value + v.obs_value IS NOT NULL
  AND building_type IN ('100', '110', '120', '121', '122', '130', '131', '132', '133', '134', '150')
WINDOW w AS (PARTITION BY sector, work_type, building_type, region_type, region
             ORDER BY u.month_start RANGE INTERVAL 11 MONTH PRECEDING)
