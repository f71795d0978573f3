-- The labels of every archived series with the dimensions that no header names.
-- Uses: canonicalize_totals
SELECT *, 'States and Territories' AS region_type, 'Total Sector' AS sector,
       'Current Prices' AS price_adjustment, 'Original' AS adjustment_type
FROM canonicalize_totals
