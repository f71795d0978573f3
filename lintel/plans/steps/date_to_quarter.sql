-- The quarter of every dated row of the archived sheets.
-- Uses: name_date_column
SELECT file_id, row_no, year(date) || 'Q' || quarter(date) AS quarter
FROM name_date_column
WHERE date IS NOT NULL
