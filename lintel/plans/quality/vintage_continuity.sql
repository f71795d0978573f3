-- How each labelled series crosses the vintage boundary.
-- Uses: approvals_deliveries, approvals_labels
WITH series AS (
    SELECT measure_label AS measure, sector_label AS sector, work_type_label AS work_type,
           building_type_label AS building_type, region_type_label AS region_type,
           region_label AS region,
           max(month_start) FILTER (vintage = '2016_2021') AS last_old,
           min(month_start) FILTER (vintage = '2021_onwards') AS first_new,
           list_sort(list(DISTINCT d.region) FILTER (vintage = '2016_2021')) AS old_codes,
           list_sort(list(DISTINCT d.region) FILTER (vintage = '2021_onwards')) AS new_codes
    FROM approvals_deliveries d
    JOIN approvals_labels USING (measure, sector, work_type, building_type, region_type, region)
    WHERE vintage IN ('2016_2021', '2021_onwards') AND COLUMNS('_label$') IS NOT NULL
    GROUP BY ALL
)
SELECT measure, sector, work_type, building_type, region_type, region,
       strftime(last_old, '%Y-%m') AS last_old_month,
       strftime(first_new, '%Y-%m') AS first_new_month,
       CASE WHEN first_new IS NULL THEN 'old_only'
            WHEN last_old IS NULL THEN 'new_only'
            WHEN first_new <= last_old THEN 'overlap'
            WHEN first_new = last_old + INTERVAL 1 MONTH THEN 'continuous'
            ELSE 'gap' END AS continuity,
       coalesce(old_codes <> new_codes, false) AS recoded
FROM series
