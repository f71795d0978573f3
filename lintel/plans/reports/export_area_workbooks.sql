-- What each sheet of each state's workbook has to hold.
-- Uses: current_approvals
SELECT left(region, 6) AS state_code, left(region_type, 3) AS sheet_name,
       count(DISTINCT (measure, sector, work_type, building_type, region_type, region))
           AS series_count,
       count(DISTINCT month) AS month_columns, count(obs_value) AS filled_cells,
       sum(obs_value)
           FILTER ((measure, sector, work_type, building_type) = ('1', '9', 'TOT', 'TOT'))
           AS dwelling_units
FROM current_approvals
WHERE region_type = 'SA2' OR region_type LIKE 'LGA%'
GROUP BY ALL
