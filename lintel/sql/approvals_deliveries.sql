-- The approvals rows that have a valid month, with NaN and infinity as null.
SELECT * REPLACE (CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value),
       time_period AS month,
       TRY_CAST(time_period || '-01' AS DATE) AS month_start
FROM approvals_obs
WHERE freq = 'M' AND regexp_full_match(time_period, '[0-9]{4}-(0[1-9]|1[0-2])')
