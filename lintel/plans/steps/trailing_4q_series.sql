-- Trailing four-row totals of every archived series, each release on its own.
-- Uses: unpivot_series, canonicalize_totals
WITH cells AS (
    SELECT topic, release_name, measure, building_type, work_type, region, quarter,
           CASE WHEN count(*) = 1 THEN min(obs_value) END AS obs_value
    FROM unpivot_series JOIN canonicalize_totals USING (file_id, col_no, topic, release_name)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN count(obs_value) OVER w = 4 AND building_type || work_type || region IS NOT NULL
            THEN sum(obs_value) OVER w END AS year_end
FROM cells
WINDOW w AS (PARTITION BY topic, release_name, measure, building_type, work_type, region
             ORDER BY quarter ROWS 3 PRECEDING)
