-- Every header of the archived sheets in every dated row of its file.
-- Uses: name_date_column
SELECT file_id, row_no, col_no, h.topic, h.release_name, h.cell_text AS header,
       year(date) || 'Q' || quarter(date) AS quarter,
       last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS quarter_time,
       c.cell_number AS obs_value
FROM (SELECT * EXCLUDE (row_no) FROM data_cells WHERE row_no = 1 AND col_no >= 2) h
JOIN name_date_column USING (file_id)
LEFT JOIN data_cells c USING (file_id, row_no, col_no)
WHERE date IS NOT NULL
