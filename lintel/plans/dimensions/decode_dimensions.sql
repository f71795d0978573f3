-- Every approvals row with labels for its codes.
-- Uses: approvals_labels
SELECT obs_id, measure_label AS measure, sector_label AS sector, work_type_label AS work_type,
       building_type_label AS building_type, region_type_label AS region_type,
       region_label AS region, f.label AS freq, time_period,
       CASE WHEN o.freq = 'M' AND regexp_full_match(time_period, '[0-9]{4}-[0-9]{2}')
            THEN last_day(TRY_CAST(time_period || '-01' AS DATE)) END AS period_end,
       CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value, vintage
FROM approvals_obs o
JOIN approvals_labels USING (measure, sector, work_type, building_type, region_type, region)
LEFT JOIN codes f ON f.dimension = 'FREQ' AND f.code = o.freq
