-- The deflators and factors between the published versions of each activity figure.
-- Uses: current_activity
WITH versions AS (
    SELECT measure, region, bld_work_type, sector_own, type_bldg, quarter,
           min(obs_value) FILTER (price_adj = 'CUR' AND tsest = '10') AS original_value,
           min(obs_value) FILTER (price_adj = 'CVM' AND tsest = '10') AS volume,
           min(obs_value) FILTER (price_adj = 'CUR' AND tsest = '20') AS adjusted,
           min(obs_value) FILTER (price_adj = 'CUR' AND tsest = '30') AS trend
    FROM current_activity
    GROUP BY ALL
)
SELECT * EXCLUDE (volume, adjusted, trend),
       100 * original_value / nullif(volume, 0) AS price_deflator,
       original_value / nullif(adjusted, 0) AS seasonal_factor,
       adjusted / nullif(trend, 0) AS irregular_factor
FROM versions
WHERE coalesce(price_deflator, seasonal_factor, irregular_factor) IS NOT NULL
