-- The figures that differ between successive archived releases.
-- Uses: unpivot_series
WITH figures AS (
    SELECT topic, release_name AS source, header, quarter, min(obs_value) AS figure
    FROM unpivot_series
    GROUP BY ALL
    HAVING count(obs_value) = 1
), pairs AS (
    SELECT *, lag(release_name) OVER (
        PARTITION BY topic ORDER BY try_strptime(release_name, '%b-%Y')) AS previous_release
    FROM (SELECT DISTINCT topic, release_name FROM sheet_cells)
    WHERE regexp_full_match(release_name, '[a-z]{3}-[0-9]{4}')
      AND try_strptime(release_name, '%b-%Y') IS NOT NULL
    QUALIFY previous_release IS NOT NULL
)
SELECT topic, release_name, previous_release, header, quarter,
       CASE WHEN o.figure IS NULL THEN 'added' WHEN n.figure IS NULL THEN 'removed'
            ELSE 'revised' END AS change_kind,
       o.figure AS old_value, n.figure AS new_value
FROM (FROM pairs JOIN figures USING (topic) WHERE source = previous_release) o
FULL JOIN (FROM pairs JOIN figures USING (topic) WHERE source = release_name) n
    USING (topic, release_name, previous_release, header, quarter)
WHERE o.figure IS DISTINCT FROM n.figure
