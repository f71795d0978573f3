-- Small-area figures summed at every ancestor, beside the ancestor's own figure.
-- Uses: current_approvals, codes
WITH RECURSIVE listed AS (
    FROM codes WHERE dimension = 'REGION'
), walk AS (
    SELECT code AS region, code AS ancestor, region_level, parent_code FROM listed
    UNION
    SELECT region, code, listed.region_level, listed.parent_code
    FROM walk JOIN listed ON code = walk.parent_code
), sums AS (
    SELECT ancestor, region_level, measure, sector, work_type, building_type, month,
           count(*) AS areas, sum(obs_value) AS area_sum
    FROM current_approvals JOIN walk USING (region)
    WHERE region_type = 'SA2' AND obs_value IS NOT NULL AND ancestor <> region
    GROUP BY ALL
)
SELECT sums.*, obs_value AS published_total
FROM sums
LEFT JOIN (SELECT * RENAME (region AS ancestor, region_type AS region_level) FROM current_approvals)
    USING (ancestor, region_level, measure, sector, work_type, building_type, month)
