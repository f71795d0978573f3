-- Every archived series with its unit and code.
-- Uses: canonicalize_totals
SELECT h.*, u.cell_text AS unit, c.cell_text AS series_code
FROM canonicalize_totals h
LEFT JOIN (FROM data_cells WHERE row_no = 2) u USING (file_id, col_no)
LEFT JOIN (FROM data_cells WHERE row_no = 10) c USING (file_id, col_no)
