-- The current approvals figures after the fetched replies have been merged in.
-- Uses: current_approvals, reply_observations
WITH batch AS (
    SELECT *, time_period AS month
    FROM reply_observations
    WHERE region_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY measure, sector, work_type, building_type, region_type, region, time_period
        ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT measure, sector, work_type, building_type, region_type, region, month,
       CASE WHEN b.message_id IS NULL THEN s.obs_value ELSE b.obs_value END AS obs_value,
       CASE WHEN b.message_id IS NULL THEN 'untouched'
            WHEN s.month_start IS NULL THEN 'inserted'
            WHEN s.obs_value IS DISTINCT FROM b.obs_value THEN 'updated'
            ELSE 'confirmed' END AS outcome
FROM current_approvals s
FULL JOIN batch b USING (measure, sector, work_type, building_type, region_type, region, month)
