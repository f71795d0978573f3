-- The labelled approvals cells that have several claims.
-- Uses: approvals_deliveries, approvals_labels
WITH claims AS (
    SELECT vintage, measure, sector, work_type, building_type, region_type, region, month,
           last(obs_value ORDER BY published_at, obs_id) AS obs_value
    FROM approvals_deliveries
    GROUP BY ALL
)
SELECT measure_label AS measure, sector_label AS sector, work_type_label AS work_type,
       building_type_label AS building_type, region_type_label AS region_type,
       region_label AS region, month, count(*) AS claims, count(DISTINCT vintage) AS vintages,
       count(DISTINCT (c.measure, c.sector, c.work_type, c.building_type, c.region_type, c.region))
           AS code_combinations,
       min(c.region) AS first_region_code, max(c.region) AS last_region_code,
       min(obs_value) AS min_value, max(obs_value) AS max_value
FROM claims c
JOIN approvals_labels USING (measure, sector, work_type, building_type, region_type, region)
GROUP BY ALL
HAVING count(*) > 1
