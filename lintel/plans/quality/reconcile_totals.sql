-- Published totals beside the sums of their complete families of components.
-- Uses: current_approvals, codes
WITH members AS (
    SELECT dimension, a.* REPLACE (
               if(dimension = 'SECTOR', parent_code, sector) AS sector,
               if(dimension = 'WORK_TYPE', parent_code, work_type) AS work_type,
               if(dimension = 'BUILDING_TYPE', parent_code, building_type) AS building_type),
           family_size
    FROM current_approvals a
    JOIN (SELECT *, count(*) OVER (PARTITION BY dimension, parent_code) AS family_size
          FROM codes WHERE parent_code IS NOT NULL AND dimension <> 'REGION')
        ON code = CASE dimension WHEN 'SECTOR' THEN sector WHEN 'WORK_TYPE' THEN work_type
                                 WHEN 'BUILDING_TYPE' THEN building_type END
)
SELECT dimension, measure, sector, work_type, building_type, region_type, region, month,
       t.obs_value AS published_total, count(*)::INT AS components,
       sum(m.obs_value) AS component_sum,
       abs(min(t.obs_value) - sum(m.obs_value)) <= 0.001 AS agrees
FROM members m
JOIN current_approvals t
    USING (measure, sector, work_type, building_type, region_type, region, month)
WHERE t.obs_value IS NOT NULL
GROUP BY ALL
HAVING count(m.obs_value) = min(family_size)
