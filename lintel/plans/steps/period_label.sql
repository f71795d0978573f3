-- Every spelling of a period in either cube.
SELECT cube_name, freq, time_period, count(*) AS deliveries,
       CASE WHEN regexp_full_match(freq || ' ' || time_period,
                                   'M [0-9]{4}-(0[1-9]|1[0-2])|Q [0-9]{4}-?Q[1-4]')
            THEN replace(time_period, '-Q', 'Q') END AS label
FROM (SELECT 'approvals' AS cube_name, freq, time_period FROM approvals_obs
      UNION ALL
      SELECT 'activity', freq, time_period FROM activity_obs)
GROUP BY ALL
