-- One lookup row per code, with its number of definitions and its previous label.
-- Uses: codes
SELECT dimension, code, c.label, c.parent_code, count(*) AS definitions,
       arg_max(e.label, e.seq) FILTER (e.label <> c.label) AS previous_label
FROM codes c JOIN code_entries e USING (dimension, code)
GROUP BY ALL
