-- The faults of every row of both cubes.
-- Uses: approvals_labels
WITH checked AS (
    SELECT 'approvals' AS cube_name, obs_id, obs_value, freq = 'M' AS right_freq,
           regexp_full_match(time_period, '[0-9]{4}-(0[1-9]|1[0-2])') AS valid_period,
           measure_label || sector_label || work_type_label || building_type_label
               || region_type_label || region_label IS NOT NULL AS listed
    FROM approvals_obs
    JOIN approvals_labels USING (measure, sector, work_type, building_type, region_type, region)
    UNION
    SELECT 'activity', obs_id, obs_value, freq = 'Q',
           regexp_full_match(time_period, '[0-9]{4}-?Q[1-4]'),
           measure IN (SELECT code FROM codes WHERE dimension = 'MEASURE')
           AND region IN (SELECT code FROM codes WHERE dimension = 'REGION')
           AND price_adj IN (SELECT code FROM codes WHERE dimension = 'PRICE_ADJ')
           AND bld_work_type IN (SELECT code FROM codes WHERE dimension = 'BLD_WORK_TYPE')
           AND sector_own IN (SELECT code FROM codes WHERE dimension = 'SECTOR_OWN')
           AND type_bldg IN (SELECT code FROM codes WHERE dimension = 'TYPE_BLDG')
           AND tsest IN (SELECT code FROM codes WHERE dimension = 'TSEST')
    FROM activity_obs
), faults AS (
    SELECT cube_name, obs_id,
           unnest([CASE WHEN NOT right_freq THEN 'wrong_freq' END,
                   CASE WHEN NOT valid_period THEN 'bad_period' END,
                   CASE WHEN NOT listed THEN 'unknown_code' END,
                   CASE WHEN obs_value IS NULL THEN 'missing_value'
                        WHEN NOT isfinite(obs_value) THEN 'non_finite'
                        WHEN obs_value < 0 THEN 'negative_value' END]) AS fault
    FROM checked
)
SELECT *, fault IN ('wrong_freq', 'bad_period') AS quarantined FROM faults WHERE fault IS NOT NULL
