-- The first column of the archived sheets.
-- Uses: data_cells
SELECT file_id, row_no, cell_text AS text, cell_date AS date
FROM data_cells
WHERE row_no >= 11 AND col_no = 1
