-- The long activity extract, numbered in report order.
-- Uses: filter_labels
SELECT row_number() OVER (
           ORDER BY state NULLS LAST, price_adjustment, building_work_type NULLS LAST,
                    sector NULLS LAST, building_type NULLS LAST, adjustment_type,
                    measure NULLS LAST, series_code, quarter) - 1 AS row_index,
       *
FROM filter_labels
