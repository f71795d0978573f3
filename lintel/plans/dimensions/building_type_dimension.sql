-- The building types in list order, with each cube's use of them.
-- Uses: codes
WITH types AS (
    SELECT *,
           (SELECT min(seq) FROM code_lists e WHERE (e.dimension, e.code) = (c.dimension, c.code))
               AS first_seq
    FROM codes c
    WHERE dimension = 'BUILDING_TYPE'
)
SELECT row_number() OVER (ORDER BY first_seq)::INT AS list_position, code, label AS building_type,
       EXISTS (FROM types child WHERE child.parent_code = t.code) AS is_total,
       (SELECT count(DISTINCT obs_id) FROM approvals_obs o WHERE o.building_type = t.code)
           AS approvals_observations,
       (SELECT count(DISTINCT obs_id) FROM activity_obs WHERE type_bldg = t.code)
           AS activity_observations
FROM types t
