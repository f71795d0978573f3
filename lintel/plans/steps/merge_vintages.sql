-- Both period-wide extracts on one row per labelled series.
-- Uses: union_slices, codes
WITH labelled AS (
    SELECT s.* REPLACE (m.label AS measure, o.label AS sector, w.label AS work_type,
                        b.label AS building_type, t.label AS region_type, r.label AS region)
    FROM (SELECT DISTINCT * FROM union_slices) s
    LEFT JOIN codes m ON m.dimension = 'MEASURE' AND m.code = s.measure
    LEFT JOIN codes o ON o.dimension = 'SECTOR' AND o.code = s.sector
    LEFT JOIN codes w ON w.dimension = 'WORK_TYPE' AND w.code = s.work_type
    LEFT JOIN codes b ON b.dimension = 'BUILDING_TYPE' AND b.code = s.building_type
    LEFT JOIN codes t ON t.dimension = 'REGION_TYPE' AND t.code = s.region_type
    LEFT JOIN codes r ON r.dimension = 'REGION' AND r.code = s.region
)
SELECT measure, sector, work_type, building_type, region_type, region,
       CASE WHEN count(COLUMNS('^m[0-9]{4}_..')) = 1 THEN min(COLUMNS('^m[0-9]{4}_..')) END AS '\0'
FROM labelled
GROUP BY ALL
