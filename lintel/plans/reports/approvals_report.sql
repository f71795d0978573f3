-- Monthly approvals of nation and states by label, with trailing twelve-row totals.
-- Uses: current_approvals, approvals_labels
WITH labelled AS (
    SELECT {'state': region_label, 'region_type': region_type_label,
            'building_work_type': work_type_label, 'sector': sector_label,
            'building_type': building_type_label} AS series,
           region_label || region_type_label || work_type_label || sector_label
               || building_type_label IS NOT NULL AS identified,
           month, measure, CASE WHEN count(*) = 1 THEN min(obs_value) END AS obs_value
    FROM current_approvals
    JOIN approvals_labels USING (measure, sector, work_type, building_type, region_type, region)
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
