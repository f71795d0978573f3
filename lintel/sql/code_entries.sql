-- Every entry of every code list.
SELECT seq, dimension, code, label, parent_code, NULL AS region_level FROM code_lists
UNION ALL
SELECT seq, 'REGION', code, label, parent_code, region_level FROM region_codes
