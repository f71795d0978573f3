-- The codes that chains of shared names connect.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.code AS here, b.code AS there
    FROM region_codes a JOIN region_codes b USING (region_level, label)
), reached AS (
    SELECT here AS code, there AS other FROM links
    UNION
    SELECT code, there FROM reached JOIN links ON here = other
)
SELECT r.code, min(other) AS lineage_code, count(DISTINCT other) AS lineage_size,
       arg_max(label, seq) FILTER (other = r.code) AS own_label,
       arg_max(label, seq) AS lineage_label
FROM reached r JOIN region_codes e ON e.code = other
GROUP BY r.code
