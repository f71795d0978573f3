-- The fields of every archived header without white space and closing semicolons.
-- Uses: split_series_header
SELECT file_id, col_no, topic, release_name,
       regexp_replace(COLUMNS('measure|building_type|work_type|region'),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS '\0'
FROM (SELECT * REPLACE (trim(region, '; ') AS region) FROM split_series_header)
