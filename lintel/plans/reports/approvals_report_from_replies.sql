-- The approvals report from the figures of the last reply that holds each cell.
-- Uses: all_reply_observations, codes
WITH received AS (
    SELECT measure, sector, work_type, building_type, region_type, region, time_period AS month,
           last(obs_value ORDER BY received_at, message_id) AS obs_value
    FROM all_reply_observations
    GROUP BY ALL
), labelled AS (
    SELECT {'state': r.label, 'region_type': t.label, 'building_work_type': w.label,
            'sector': o.label, 'building_type': b.label} AS series,
           r.label || t.label || w.label || o.label || b.label IS NOT NULL AS identified,
           month, measure, CASE WHEN count(*) = 1 THEN min(obs_value) END AS obs_value
    FROM received
    LEFT JOIN codes r ON r.dimension = 'REGION' AND r.code = region
    LEFT JOIN codes t ON t.dimension = 'REGION_TYPE' AND t.code = region_type
    LEFT JOIN codes w ON w.dimension = 'WORK_TYPE' AND w.code = work_type
    LEFT JOIN codes o ON o.dimension = 'SECTOR' AND o.code = sector
    LEFT JOIN codes b ON b.dimension = 'BUILDING_TYPE' AND b.code = building_type
    WHERE region_type IN ('AUS', 'STE') AND building_type IN (
        'TOT', '110', '120', '121', '122', '130', '131', '132', '133', '134', '150')
    GROUP BY ALL
), cells AS (
    PIVOT labelled
    ON measure IN ('1' AS dwelling_units, '2' AS building_jobs_value, '3' AS building_jobs)
    USING min(obs_value)
)
SELECT row_number() OVER (ORDER BY series, month) - 1 AS row_index, unnest(series), month,
       building_jobs, dwelling_units, building_jobs_value,
       CASE WHEN identified AND count(dwelling_units) OVER w = 12
            THEN sum(dwelling_units) OVER w END AS year_end_dwelling_units,
       CASE WHEN identified AND count(building_jobs_value) OVER w = 12
            THEN sum(building_jobs_value) OVER w END AS year_end_building_jobs_value,
       last_day((month || '-01')::DATE) AS month_time
FROM (SELECT DISTINCT series, identified FROM cells)
CROSS JOIN (SELECT DISTINCT month FROM cells)
LEFT JOIN cells USING (series, identified, month)
WINDOW w AS (PARTITION BY series ORDER BY month ROWS 11 PRECEDING)
