-- The deliveries per publication day and region type once every row has arrived.
WITH deliveries AS (
    SELECT DISTINCT *,
           CASE WHEN freq = 'M' AND regexp_full_match(time_period, '[0-9]{4}-(0[1-9]|1[0-2])')
                THEN time_period END AS month
    FROM approvals_obs
)
SELECT published_at::DATE AS published_day, region_type, count(*) AS observations,
       count(DISTINCT region) AS regions,
       count(*) FILTER (isfinite(obs_value) IS NOT TRUE) AS missing_values,
       count(*) - count(month) AS invalid_periods,
       min(month) AS first_month, max(month) AS last_month
FROM deliveries
GROUP BY ALL
