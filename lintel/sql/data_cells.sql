-- The distinct cells of the archived data sheets, read as dates and as numbers.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(cell_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(cell_text AS DATE) END AS cell_date,
       regexp_full_match(cell_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AS is_number,
       CASE WHEN is_number THEN TRY_CAST(trim(cell_text) AS DOUBLE) END AS cell_number
FROM sheet_cells
WHERE sheet_name = 'Data1'
