-- The labels of each combination of approvals codes.
-- Uses: codes
SELECT s.*, m.label AS measure_label, o.label AS sector_label, w.label AS work_type_label,
       b.label AS building_type_label, t.label AS region_type_label, r.label AS region_label
FROM (SELECT DISTINCT measure, sector, work_type, building_type, region_type, region
      FROM approvals_obs) s
LEFT JOIN codes m ON m.dimension = 'MEASURE' AND m.code = s.measure
LEFT JOIN codes o ON o.dimension = 'SECTOR' AND o.code = s.sector
LEFT JOIN codes w ON w.dimension = 'WORK_TYPE' AND w.code = s.work_type
LEFT JOIN codes b ON b.dimension = 'BUILDING_TYPE' AND b.code = s.building_type
LEFT JOIN codes t ON t.dimension = 'REGION_TYPE' AND t.code = s.region_type
LEFT JOIN codes r ON r.dimension = 'REGION' AND r.code = s.region
