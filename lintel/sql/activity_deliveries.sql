-- The activity rows that have a valid quarter, with NaN and infinity as null.
SELECT * REPLACE (CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value),
       replace(time_period, '-', '') AS quarter,
       make_date(left(time_period, 4)::INT, right(time_period, 1)::INT * 3 - 2, 1) AS quarter_start
FROM activity_obs
WHERE freq = 'Q' AND regexp_full_match(time_period, '[0-9]{4}-?Q[1-4]')
