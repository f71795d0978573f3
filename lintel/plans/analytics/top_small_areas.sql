-- Each state's three small areas with the most dwellings approved in the trailing year.
-- Uses: approvals_year_ends, codes
SELECT left(region, 6) AS state_code, month,
       (row_number() OVER (w ORDER BY year_end DESC, region))::INT AS rank_no,
       region, label AS area, year_end, year_end / nullif(sum(year_end) OVER w, 0) AS state_share
FROM approvals_year_ends LEFT JOIN codes ON dimension = 'REGION' AND code = region
WHERE (region_type, measure, sector, work_type, building_type) = ('SA2', '1', '9', 'TOT', 'TOT')
  AND year_end IS NOT NULL
WINDOW w AS (PARTITION BY left(region, 6), month)
QUALIFY rank_no <= 3
