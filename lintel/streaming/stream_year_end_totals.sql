-- Each approvals series' latest trailing year once every row has arrived.
-- Uses: approvals_year_ends, codes
SELECT measure, sector, work_type, building_type, region_type, region, label AS region_label,
       month AS latest_month, obs_value AS latest_value,
       (count(obs_value) OVER (w ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING))::INT
           AS months_reported,
       year_end
FROM approvals_year_ends LEFT JOIN codes ON dimension = 'REGION' AND code = region
WINDOW w AS (PARTITION BY measure, sector, work_type, building_type, region_type, region)
QUALIFY month = max(month) OVER w
