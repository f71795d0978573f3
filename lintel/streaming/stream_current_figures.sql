-- Each activity cell's first and current figure once every row has arrived.
-- Uses: activity_deliveries
SELECT *, obs_value IS DISTINCT FROM first_published_value AS revised
FROM (
    SELECT measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter,
           last(d.obs_id ORDER BY d.published_at, d.obs_id) AS obs_id,
           max(d.published_at) AS published_at,
           last(d.obs_value ORDER BY d.published_at, d.obs_id) AS obs_value,
           first(d.obs_value ORDER BY d.published_at, d.obs_id) AS first_published_value
    FROM activity_deliveries d
    GROUP BY ALL
)
