-- Every approvals series by calendar quarter.
-- Uses: current_approvals
SELECT measure, sector, work_type, building_type, region_type, region,
       left(month, 4) || 'Q' || quarter(month_start) AS quarter,
       last_day(date_trunc('quarter', month_start) + INTERVAL 2 MONTH) AS quarter_time,
       count(obs_value)::INT AS months_reported,
       CASE WHEN count(obs_value) = 3 THEN sum(obs_value) END AS quarter_total
FROM current_approvals
GROUP BY ALL
