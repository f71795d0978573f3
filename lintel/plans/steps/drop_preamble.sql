-- The archived cells below header and preamble.
-- Uses: data_cells
SELECT file_id, row_no, col_no, cell_text AS text FROM data_cells WHERE row_no >= 11
