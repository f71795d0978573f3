-- Every approvals figure and trailing total against a year earlier.
-- Uses: approvals_year_ends
SELECT measure, sector, work_type, building_type, region_type, region, a.month, a.obs_value,
       b.obs_value AS value_year_ago, a.obs_value / nullif(b.obs_value, 0) AS month_ratio,
       a.year_end, b.year_end AS year_end_year_ago,
       a.year_end / nullif(b.year_end, 0) AS year_end_ratio
FROM approvals_year_ends a
LEFT JOIN (SELECT * REPLACE (month_start + INTERVAL 1 YEAR AS month_start)
           FROM approvals_year_ends) b
    USING (measure, sector, work_type, building_type, region_type, region, month_start)
