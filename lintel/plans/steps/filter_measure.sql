-- The archived rows of the value of work not yet commenced.
-- Uses: unpivot_series, trim_delimiters
SELECT u.*
FROM unpivot_series u JOIN trim_delimiters h USING (file_id, col_no)
WHERE u.topic = 'value_not_commenced' AND h.measure = 'Value of work not yet commenced'
