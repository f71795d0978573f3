-- Trailing four-row totals of every activity series on the full quarter grid.
-- Uses: current_activity
SELECT measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter,
       quarter_start IS NOT NULL AS observed, obs_value,
       (count(obs_value) OVER w)::INT AS values_in_window,
       CASE WHEN count(obs_value) OVER w = 4 THEN sum(obs_value) OVER w END AS year_end
FROM (SELECT DISTINCT * EXCLUDE (quarter, quarter_start, obs_value) FROM current_activity)
CROSS JOIN (SELECT DISTINCT quarter FROM current_activity)
LEFT JOIN current_activity
    USING (measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter)
WINDOW w AS (PARTITION BY measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest
             ORDER BY quarter ROWS 3 PRECEDING)
