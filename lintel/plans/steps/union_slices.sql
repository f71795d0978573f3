-- Both period-wide extracts stacked by column name, with null for what is not finite.
SELECT vintage, measure, sector, work_type, building_type, region_type, region,
       CASE WHEN isfinite(COLUMNS('^m[0-9]{4}_..')) THEN COLUMNS('^m[0-9]{4}_..') END AS '\0'
FROM (
    SELECT '2016_2021' AS vintage, * FROM approvals_wide_old
    UNION ALL BY NAME
    SELECT '2021_onwards' AS vintage, * FROM approvals_wide_new
)
