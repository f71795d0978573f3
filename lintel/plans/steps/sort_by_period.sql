-- The long rows of the archived sheets, numbered by quarter.
-- Uses: unpivot_series
SELECT row_number() OVER (ORDER BY quarter, file_id, row_no, col_no) - 1 AS row_index, *
FROM unpivot_series
