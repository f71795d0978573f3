-- What the CSV of the long activity extract has to hold.
-- Uses: filter_labels
SELECT * FROM filter_labels
