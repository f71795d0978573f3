-- Yearly shares of the three kinds of dwelling, per small area and per state.
-- Uses: current_approvals
WITH counting AS (
    FROM current_approvals
    WHERE (region_type, measure, sector, work_type) = ('SA2', '1', '9', 'TOT')
      AND building_type IN ('110', '120', '130')
    QUALIFY count(obs_value) OVER (PARTITION BY region, month) = 3
), yearly AS (
    SELECT region, year(month_start)::INT AS calendar_year, building_type,
           count(*)::INT AS months_counted, sum(obs_value) AS dwelling_units
    FROM counting
    GROUP BY ALL
)
SELECT *,
       dwelling_units / nullif(sum(dwelling_units) OVER (PARTITION BY region, calendar_year), 0)
           AS area_share,
       sum(dwelling_units) OVER (PARTITION BY left(region, 6), calendar_year, building_type)
           / nullif(sum(dwelling_units) OVER (PARTITION BY left(region, 6), calendar_year), 0)
           AS state_share,
       area_share / nullif(state_share, 0) AS concentration
FROM yearly
