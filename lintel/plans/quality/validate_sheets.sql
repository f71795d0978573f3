-- The offending cells of the archived sheets.
-- Uses: data_cells
WITH headers AS (
    FROM data_cells WHERE row_no = 1 AND col_no >= 2
), dates AS (
    FROM data_cells WHERE row_no >= 11 AND col_no = 1
), figures AS (
    FROM data_cells SEMI JOIN (FROM dates WHERE cell_date IS NOT NULL) USING (file_id, row_no)
    WHERE col_no >= 2
), faults AS (
    SELECT *, 'short_header' AS fault FROM headers
    WHERE len(string_split(cell_text, ';')) < if(topic = 'dwellings_not_commenced', 4, 3)
    UNION ALL
    SELECT *, 'repeated_header' FROM headers
    QUALIFY row_number() OVER (
        PARTITION BY file_id, regexp_replace(cell_text, '[;\t-\r\x{85}\pZ]', '', 'g')
        ORDER BY col_no) > 1
    UNION ALL
    SELECT *, 'bad_date' FROM dates WHERE cell_date IS NULL
    UNION ALL
    SELECT *, 'repeated_quarter' FROM dates WHERE cell_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, date_trunc('quarter', cell_date) ORDER BY row_no) > 1
    UNION ALL
    SELECT *, 'no_header' FROM figures ANTI JOIN headers USING (file_id, col_no)
    UNION ALL
    SELECT *, 'not_number' FROM figures WHERE NOT is_number AND replace(cell_text, ' ', '') <> ''
)
SELECT file_id, row_no, col_no, fault, cell_text FROM faults
