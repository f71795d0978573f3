-- Every approvals series in every month that any series has.
-- Uses: current_approvals
SELECT measure, sector, work_type, building_type, region_type, region, month,
       month_start IS NOT NULL AS observed, obs_value
FROM (SELECT DISTINCT * EXCLUDE (month, month_start, obs_value) FROM current_approvals)
CROSS JOIN (SELECT DISTINCT month FROM current_approvals)
LEFT JOIN current_approvals
    USING (measure, sector, work_type, building_type, region_type, region, month)
