-- Dwellings completed less those approved for demolition.
-- Uses: unpivot_series, trim_delimiters, current_activity, codes
WITH demolitions AS (
    SELECT region AS state, quarter, CASE WHEN count(*) = 1 THEN min(obs_value) END AS demolished
    FROM unpivot_series JOIN trim_delimiters USING (file_id, col_no, topic, release_name)
    WHERE topic = 'demolitions' AND release_name = 'feb-2024'
      AND building_type = 'Total (Type of Building)'
    GROUP BY ALL
), completions AS (
    SELECT label AS state, quarter, quarter_start,
           CASE WHEN count(*) = 1 THEN min(obs_value) END AS completed
    FROM current_activity JOIN codes ON dimension = 'REGION' AND code = region
    WHERE (measure, price_adj, tsest, sector_own, bld_work_type, type_bldg)
        = ('M7', 'CUR', '10', '9', 'TOT', 'TOT')
    GROUP BY ALL
)
SELECT state, quarter, completed, demolished, completed - demolished AS net_added,
       CASE WHEN count(net_added) OVER w = 4 THEN sum(net_added) OVER w END AS year_end_net_added
FROM completions JOIN demolitions USING (state, quarter)
WINDOW w AS (PARTITION BY state ORDER BY quarter_start RANGE INTERVAL 9 MONTH PRECEDING)
