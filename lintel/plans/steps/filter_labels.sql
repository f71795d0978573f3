-- The original activity figures at current prices, with labels.
-- Uses: current_activity, codes
SELECT r.label AS state, p.label AS price_adjustment, w.label AS building_work_type,
       o.label AS sector, b.label AS building_type, t.label AS adjustment_type, m.label AS measure,
       concat_ws('.', a.measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest)
           AS series_code,
       quarter, obs_value
FROM current_activity a
JOIN codes p ON p.dimension = 'PRICE_ADJ' AND p.code = price_adj AND p.label = 'Current Prices'
JOIN codes t ON t.dimension = 'TSEST' AND t.code = tsest AND t.label = 'Original'
LEFT JOIN codes m ON m.dimension = 'MEASURE' AND m.code = a.measure
LEFT JOIN codes r ON r.dimension = 'REGION' AND r.code = region
LEFT JOIN codes w ON w.dimension = 'BLD_WORK_TYPE' AND w.code = bld_work_type
LEFT JOIN codes o ON o.dimension = 'SECTOR_OWN' AND o.code = sector_own
LEFT JOIN codes b ON b.dimension = 'TYPE_BLDG' AND b.code = type_bldg
