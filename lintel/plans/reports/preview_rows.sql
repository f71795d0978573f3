-- The first five small-area figures.
-- Uses: current_approvals, codes
SELECT row_number() OVER (ORDER BY region, measure, sector, work_type, building_type, month)::INT
           AS row_no,
       region, label AS region_label, measure, sector, work_type, building_type, month, obs_value
FROM current_approvals LEFT JOIN codes ON dimension = 'REGION' AND code = region
WHERE region_type = 'SA2'
QUALIFY row_no <= 5
