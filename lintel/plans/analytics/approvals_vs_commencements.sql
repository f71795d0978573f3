-- Dwellings approved, commenced and completed per quarter.
-- Uses: current_approvals, current_activity
WITH approvals AS (
    SELECT region, sector, work_type, building_type,
           date_trunc('quarter', month_start)::DATE AS quarter_start, sum(obs_value) AS approved
    FROM current_approvals
    WHERE measure = '1' AND region_type IN ('AUS', 'STE')
    GROUP BY ALL
    HAVING count(obs_value) = 3
), flows AS (
    SELECT region, sector_own AS sector, bld_work_type AS work_type, type_bldg AS building_type,
           quarter, quarter_start, min(obs_value) FILTER (measure = 'M6') AS commenced,
           min(obs_value) FILTER (measure = 'M7') AS completed
    FROM current_activity
    WHERE price_adj = 'CUR' AND tsest = '10'
    GROUP BY ALL
)
SELECT region, sector, work_type, building_type, quarter, approved, commenced, completed,
       CASE WHEN count(*) OVER w = 4 THEN sum(approved) OVER w END AS year_end_approved,
       CASE WHEN count(*) OVER w = 4 THEN sum(commenced) OVER w END AS year_end_commenced,
       year_end_commenced / nullif(year_end_approved, 0) AS start_ratio
FROM approvals JOIN flows USING (region, sector, work_type, building_type, quarter_start)
WHERE commenced IS NOT NULL
WINDOW w AS (PARTITION BY region, sector, work_type, building_type
             ORDER BY quarter_start RANGE INTERVAL 9 MONTH PRECEDING)
