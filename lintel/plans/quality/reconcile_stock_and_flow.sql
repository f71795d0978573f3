-- Each quarter's change in work under construction against its flows.
-- Uses: current_activity
WITH quarters AS (
    SELECT if(measure >= 'M6', 'dwellings', 'value') AS basis,
           region, bld_work_type, sector_own, type_bldg, quarter, quarter_start,
           min(obs_value) FILTER (measure IN ('M3', 'M6')) AS commenced,
           min(obs_value) FILTER (measure IN ('M4', 'M7')) AS completed,
           min(obs_value) FILTER (measure IN ('M5', 'M8')) AS stock
    FROM current_activity
    WHERE price_adj = 'CUR' AND tsest = '10'
    GROUP BY ALL
)
SELECT basis, region, bld_work_type, sector_own, type_bldg, q.quarter, p.stock AS opening_stock,
       q.commenced, q.completed, q.stock AS closing_stock,
       round(q.stock - p.stock - q.commenced + q.completed, 3) + 0 AS residual,
       residual = 0 AS balanced
FROM quarters q JOIN quarters p USING (basis, region, bld_work_type, sector_own, type_bldg)
WHERE q.quarter_start = p.quarter_start + INTERVAL 3 MONTH AND residual IS NOT NULL
