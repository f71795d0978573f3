-- Each request's usable reply as a labelled series-by-period grid.
-- Uses: reply_observations, fetch_outcomes, codes
WITH cells AS (
    SELECT *, replace(time_period, '-Q', 'Q') AS period, tsest IS NOT NULL AS is_activity,
           CASE WHEN is_activity
                THEN concat_ws('.', measure, region, price_adj, work_type, sector, building_type,
                               tsest)
                ELSE concat_ws('.', measure, sector, work_type, building_type, region_type, region)
           END AS series_code
    FROM reply_observations
    WHERE message_id IN (SELECT loaded_message_id FROM fetch_outcomes)
), series AS (
    SELECT DISTINCT request_id, series_code, m.label AS measure, r.label AS region,
           t.label AS region_type, w.label AS work_type, o.label AS sector,
           b.label AS building_type, p.label AS price_adj, a.label AS tsest
    FROM cells c
    LEFT JOIN codes m ON m.dimension = 'MEASURE' AND m.code = c.measure
    LEFT JOIN codes r ON r.dimension = 'REGION' AND r.code = c.region
    LEFT JOIN codes t ON t.dimension = 'REGION_TYPE' AND t.code = c.region_type
    LEFT JOIN codes p ON p.dimension = 'PRICE_ADJ' AND p.code = c.price_adj
    LEFT JOIN codes a ON a.dimension = 'TSEST' AND a.code = c.tsest
    LEFT JOIN codes w
        ON w.dimension = if(is_activity, 'BLD_WORK_TYPE', 'WORK_TYPE') AND w.code = c.work_type
    LEFT JOIN codes o ON o.dimension = if(is_activity, 'SECTOR_OWN', 'SECTOR') AND o.code = c.sector
    LEFT JOIN codes b
        ON b.dimension = if(is_activity, 'TYPE_BLDG', 'BUILDING_TYPE') AND b.code = c.building_type
)
SELECT request_id, series_code, period, series.* EXCLUDE (request_id, series_code), obs_value
FROM series
JOIN (SELECT DISTINCT request_id, period FROM cells) USING (request_id)
LEFT JOIN cells USING (request_id, series_code, period)
