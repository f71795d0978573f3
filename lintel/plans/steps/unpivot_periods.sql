-- Both period-wide extracts as long rows.
WITH cells AS (
    SELECT '2016_2021' AS vintage, * FROM approvals_wide_old
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^m[0-9]{4}_')))
    UNION ALL
    SELECT '2021_onwards', * FROM approvals_wide_new
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^m[0-9]{4}_')))
)
SELECT * EXCLUDE (name, cell), replace(name[2:], '_', '-') AS month,
       last_day(strptime(name, 'm%Y_%m')) AS month_end,
       CASE WHEN isfinite(cell) THEN cell END AS obs_value
FROM cells
