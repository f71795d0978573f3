-- The latest delivery of each activity cell.
-- Uses: activity_deliveries
SELECT measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest,
       quarter, quarter_start, obs_value
FROM activity_deliveries
QUALIFY row_number() OVER (
    PARTITION BY measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, quarter
    ORDER BY published_at DESC, obs_id DESC) = 1
