-- The labelled activity cube with one column per measure.
-- Uses: current_activity, codes
PIVOT (
    SELECT r.label AS region, p.label AS price_adj, w.label AS bld_work_type,
           o.label AS sector_own, b.label AS type_bldg, t.label AS tsest, quarter, measure,
           CASE WHEN count(*) = 1 THEN min(obs_value) END AS obs_value
    FROM current_activity a
    LEFT JOIN codes r ON r.dimension = 'REGION' AND r.code = a.region
    LEFT JOIN codes p ON p.dimension = 'PRICE_ADJ' AND p.code = a.price_adj
    LEFT JOIN codes w ON w.dimension = 'BLD_WORK_TYPE' AND w.code = a.bld_work_type
    LEFT JOIN codes o ON o.dimension = 'SECTOR_OWN' AND o.code = a.sector_own
    LEFT JOIN codes b ON b.dimension = 'TYPE_BLDG' AND b.code = a.type_bldg
    LEFT JOIN codes t ON t.dimension = 'TSEST' AND t.code = a.tsest
    GROUP BY ALL
)
ON measure IN (
    'M1' AS work_done, 'M2' AS work_yet_to_be_done, 'M3' AS work_commenced, 'M4' AS work_completed,
    'M5' AS work_under_construction, 'M6' AS dwelling_units_commenced,
    'M7' AS dwelling_units_completed, 'M8' AS dwelling_units_under_construction)
USING min(obs_value)
