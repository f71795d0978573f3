-- Every series with straight lines through its inner gaps.
-- Uses: current_approvals
WITH known AS (
    SELECT *, month_start AS known_month FROM current_approvals WHERE obs_value IS NOT NULL
), calendar AS (
    SELECT * EXCLUDE (months), unnest(months)::DATE AS month_start
    FROM (SELECT measure, sector, work_type, building_type, region_type, region,
                 generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) AS months
          FROM known GROUP BY ALL)
), filled AS (
    SELECT *, last(obs_value IGNORE NULLS) OVER earlier AS v0,
           last(obs_value IGNORE NULLS) OVER later AS v1,
           max(known_month) OVER earlier AS m0, min(known_month) OVER later AS m1,
           coalesce(obs_value,
                    v0 + (v1 - v0) * datediff('month', m0, month_start) / datediff('month', m0, m1))
               AS filled_value
    FROM calendar
    LEFT JOIN known
        USING (measure, sector, work_type, building_type, region_type, region, month_start)
    WINDOW series AS (PARTITION BY measure, sector, work_type, building_type, region_type, region),
           earlier AS (series ORDER BY month_start), later AS (series ORDER BY month_start DESC)
)
SELECT measure, sector, work_type, building_type, region_type, region,
       strftime(month_start, '%Y-%m') AS month, filled_value, obs_value IS NULL AS estimated,
       CASE WHEN count(*) OVER w = 12 THEN sum(filled_value) OVER w END AS year_end,
       (count(*) OVER w - count(obs_value) OVER w)::INT AS estimated_months
FROM filled
WINDOW w AS (PARTITION BY measure, sector, work_type, building_type, region_type, region
             ORDER BY month_start ROWS 11 PRECEDING)
