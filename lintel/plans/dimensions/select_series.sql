-- The series that each saved key selects.
WITH series AS (
    SELECT 'approvals' AS cube_name, count(DISTINCT obs_id) AS observations,
           [measure, sector, work_type, building_type, region_type, region, freq] AS series_codes
    FROM approvals_obs GROUP BY ALL
    UNION ALL
    SELECT 'activity', count(DISTINCT obs_id),
           [measure, region, price_adj, bld_work_type, sector_own, type_bldg, tsest, freq]
    FROM activity_obs GROUP BY ALL
)
SELECT key_id, cube_name, array_to_string(series_codes, '.') AS series_code, observations
FROM (SELECT *, string_split(series_key, '.') AS positions FROM series_keys)
JOIN series USING (cube_name)
WHERE len(positions) = len(series_codes)
  AND list_bool_and([p[1] = '' OR (p[2] <> '' AND list_contains(string_split(p[1], '+'), p[2]))
                     FOR p IN list_zip(positions, series_codes)])
