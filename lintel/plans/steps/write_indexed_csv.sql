-- What the numbered CSV of the long activity extract has to hold.
-- Uses: sort_by_series
SELECT * FROM sort_by_series
