-- The last definition of each code.
-- Uses: code_entries
SELECT * FROM code_entries
QUALIFY seq = max(seq) OVER (PARTITION BY dimension, code)
