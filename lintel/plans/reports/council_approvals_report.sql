-- Approvals per council name and July-to-June year; the latest edition of a month counts.
-- Uses: current_approvals, codes
WITH counted AS (
    SELECT coalesce(label, region) AS council, a.*
    FROM current_approvals a LEFT JOIN codes ON dimension = 'REGION' AND code = region
    WHERE region_type LIKE 'LGA%'
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(label, region), measure, sector, work_type, building_type, month
        ORDER BY region_type DESC, region DESC) = 1
)
SELECT council, measure, sector, work_type, building_type,
       year(month_start + INTERVAL 6 MONTH)::INT AS financial_year,
       count(obs_value)::INT AS months_reported, sum(obs_value) AS reported_total,
       CASE WHEN count(obs_value) = 12 THEN sum(obs_value) END AS year_total,
       max(region_type) AS latest_edition
FROM counted
GROUP BY ALL
