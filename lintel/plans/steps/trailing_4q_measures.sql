-- Trailing four-row totals of the activity measures on the full quarter grid, by code.
-- Uses: activity_by_measure
SELECT region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter,
       CASE WHEN count(COLUMNS('^(work|dwelling)_.*')) OVER w = 4
            THEN sum(COLUMNS('^(work|dwelling)_.*')) OVER w END AS 'year_end_\0'
FROM (SELECT DISTINCT region, price_adj, bld_work_type, sector_own, type_bldg, tsest
      FROM activity_by_measure)
CROSS JOIN (SELECT DISTINCT quarter FROM activity_by_measure)
LEFT JOIN activity_by_measure
    USING (region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter)
WINDOW w AS (PARTITION BY region, price_adj, bld_work_type, sector_own, type_bldg, tsest
             ORDER BY quarter ROWS 3 PRECEDING)
