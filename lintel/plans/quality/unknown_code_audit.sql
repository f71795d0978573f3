-- The codes that their lists lack.
-- Uses: codes
WITH uses AS (
    SELECT 'approvals' AS cube_name, upper(name) AS dimension, code, obs_id, place, published_at
    FROM (SELECT *, region AS place FROM approvals_obs)
    UNPIVOT (code FOR name IN (measure, sector, work_type, building_type, region_type, region,
                               freq))
    UNION ALL
    SELECT 'activity', upper(name), code, obs_id, place, published_at
    FROM (SELECT *, region AS place FROM activity_obs)
    UNPIVOT (code FOR name IN (measure, region, price_adj, bld_work_type, sector_own, type_bldg,
                               tsest, freq))
)
SELECT cube_name, dimension, code, count(DISTINCT obs_id) AS observations,
       count(DISTINCT place) AS regions, min(published_at) AS first_published,
       max(published_at) AS last_published
FROM uses ANTI JOIN codes USING (dimension, code)
GROUP BY ALL
