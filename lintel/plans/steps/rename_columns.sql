-- The long activity extract under the report's headings.
-- Uses: filter_labels
SELECT * RENAME (
    state AS "State", price_adjustment AS "Price Adjustment",
    building_work_type AS "Building Work Type", sector AS "Sector",
    building_type AS "Building Type", adjustment_type AS "Adjustment Type", quarter AS "Quarter")
FROM filter_labels
