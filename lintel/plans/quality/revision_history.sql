-- Every version of every approvals figure with its span.
-- Uses: approvals_deliveries
WITH issued AS (
    SELECT measure, sector, work_type, building_type, region_type, region, month, published_at,
           last(obs_value ORDER BY obs_id) AS obs_value
    FROM approvals_deliveries
    GROUP BY ALL
), starts AS (
    FROM issued
    WINDOW cell AS (
        PARTITION BY measure, sector, work_type, building_type, region_type, region, month
        ORDER BY published_at)
    QUALIFY row_number() OVER cell = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER cell
)
SELECT measure, sector, work_type, building_type, region_type, region, month,
       (row_number() OVER w)::INT AS version_no, obs_value, published_at AS valid_from,
       lead(published_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY measure, sector, work_type, building_type, region_type, region, month
             ORDER BY published_at)
