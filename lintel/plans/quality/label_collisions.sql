-- The codes that share their label with another code of their dimension.
-- Uses: codes
SELECT dimension, code, label, region_level,
       count(*) OVER (PARTITION BY dimension, label) AS codes_with_label,
       count(*) OVER (PARTITION BY dimension, label, region_level) > 1 AS same_level_clash
FROM codes
QUALIFY codes_with_label > 1
