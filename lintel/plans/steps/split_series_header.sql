-- The fields of every archived header as written.
-- Uses: data_cells
WITH headers AS (
    SELECT *, string_split(cell_text, ';') AS fields,
           if(topic = 'dwellings_not_commenced', 4, 3) AS last_field
    FROM data_cells
    WHERE row_no = 1 AND col_no >= 2
)
SELECT file_id, col_no, topic, release_name, fields[1] AS measure, fields[2] AS building_type,
       CASE WHEN last_field = 4 THEN fields[3] END AS work_type,
       CASE WHEN len(fields) >= last_field THEN array_to_string(fields[last_field:], ';') END
           AS region
FROM headers
