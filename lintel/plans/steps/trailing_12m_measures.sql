-- Trailing twelve-row totals of approved dwellings and value on the full month grid, by code.
-- Uses: densify_series
WITH cells AS (
    SELECT region, sector, work_type, building_type, region_type, month,
           min(obs_value) FILTER (measure = '1') AS units,
           min(obs_value) FILTER (measure = '2') AS worth
    FROM densify_series
    GROUP BY ALL
)
SELECT * EXCLUDE (units, worth),
       CASE WHEN count(units) OVER w = 12 THEN sum(units) OVER w END AS year_end_dwelling_units,
       CASE WHEN count(worth) OVER w = 12 THEN sum(worth) OVER w END AS year_end_building_jobs_value
FROM cells
WINDOW w AS (PARTITION BY region, sector, work_type, building_type, region_type
             ORDER BY month ROWS 11 PRECEDING)
