-- The labels of every archived series.
-- Uses: trim_delimiters
SELECT * REPLACE (
    if(building_type = 'Total (Type of Building)', 'Total', building_type) AS building_type,
    if(work_type = 'Total (Type of Work)' OR topic <> 'dwellings_not_commenced',
       'Total Work', work_type) AS work_type)
FROM trim_delimiters
