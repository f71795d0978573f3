-- Each activity series' latest trailing year on past run dates, then and now.
-- Uses: current_activity
WITH runs AS (
    SELECT make_date(run_year::INT, 1, 1) AS run_date FROM range(2018, 2026) years(run_year)
), published AS (
    SELECT run_date, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest,
           quarter, quarter_start AS known_start,
           last(obs_value ORDER BY published_at, obs_id) AS value_then
    FROM activity_deliveries JOIN runs ON published_at < run_date
    GROUP BY ALL
), last_year AS (
    FROM current_activity CROSS JOIN runs
    LEFT JOIN published USING (
        run_date, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter)
    WINDOW w AS (PARTITION BY run_date, measure, region, price_adj, bld_work_type, sector_own,
                              type_bldg, tsest)
    QUALIFY datediff('quarter', quarter_start, max(known_start) OVER w) BETWEEN 0 AND 3
)
SELECT run_date, measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest,
       max(quarter) AS latest_quarter,
       CASE WHEN count(value_then) = 4 THEN sum(value_then) END AS year_end_then,
       CASE WHEN count(obs_value) = 4 THEN sum(obs_value) END AS year_end_now
FROM last_year
GROUP BY ALL
