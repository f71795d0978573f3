-- The latest delivery of each approvals cell.
-- Uses: approvals_deliveries
SELECT measure, sector, work_type, building_type, region_type, region, month, month_start, obs_value
FROM approvals_deliveries
QUALIFY row_number() OVER (
    PARTITION BY measure, sector, work_type, building_type, region_type, region, month
    ORDER BY published_at DESC, obs_id DESC) = 1
