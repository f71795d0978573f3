-- The archived figure cells as numbers.
-- Uses: data_cells
SELECT file_id, row_no, col_no, cell_text AS text, cell_number AS obs_value,
       NOT is_number AND replace(cell_text, ' ', '') <> '' AS is_marker
FROM data_cells
WHERE row_no >= 11 AND col_no >= 2
