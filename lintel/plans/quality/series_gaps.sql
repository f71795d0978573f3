-- The runs of grid months without a value that lie between two values.
-- Uses: densify_series
WITH runs AS (
    SELECT *, count(obs_value) OVER (w ORDER BY month) AS values_before,
           count(obs_value) OVER w AS all_values
    FROM densify_series
    WINDOW w AS (PARTITION BY measure, sector, work_type, building_type, region_type, region)
)
SELECT measure, sector, work_type, building_type, region_type, region,
       min(month) AS first_month, max(month) AS last_month, count(*)::INT AS missing_months,
       (count(*) FILTER (observed))::INT AS null_months
FROM runs
WHERE obs_value IS NULL AND values_before BETWEEN 1 AND all_values - 1
GROUP BY measure, sector, work_type, building_type, region_type, region, values_before
