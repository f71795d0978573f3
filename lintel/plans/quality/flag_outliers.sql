-- The figures whose modified z-score is beyond 3.5.
-- Uses: current_approvals
WITH centred AS (
    SELECT * EXCLUDE (month_start), median(obs_value) OVER w AS series_median
    FROM current_approvals
    WHERE obs_value IS NOT NULL
    WINDOW w AS (PARTITION BY measure, sector, work_type, building_type, region_type, region)
    QUALIFY count(*) OVER w >= 12
), spread AS (
    SELECT *, median(abs(obs_value - series_median)) OVER (
        PARTITION BY measure, sector, work_type, building_type, region_type, region)
        AS median_deviation
    FROM centred
)
SELECT *, 0.6745::DOUBLE * (obs_value - series_median) / median_deviation AS score
FROM spread
WHERE median_deviation > 0 AND abs(score) > 3.5
