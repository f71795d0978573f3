-- What each wanted small-area slice holds.
-- Uses: approvals_deliveries
WITH wanted AS (
    SELECT vintage,
           unnest(['TOT', '100', '110', '120', '121', '122', '130', '131', '132', '133', '134',
                   '150', '700']) AS building_type
    FROM (VALUES ('2016_2021'), ('2021_onwards')) vintages(vintage)
)
SELECT vintage, building_type, count(obs_id) > 0 AS present, count(DISTINCT obs_id) AS observations,
       count(DISTINCT (measure, sector, work_type, region)) FILTER (obs_id IS NOT NULL)
           AS series_count,
       count(DISTINCT region) AS regions, min(month) AS first_month, max(month) AS last_month
FROM wanted
LEFT JOIN (FROM approvals_deliveries WHERE region_type = 'SA2') USING (vintage, building_type)
GROUP BY ALL
