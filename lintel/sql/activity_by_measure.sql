-- The coded activity cube with one column per measure.
-- Uses: current_activity
PIVOT (SELECT * EXCLUDE (quarter_start) FROM current_activity)
ON measure IN (
    'M1' AS work_done, 'M2' AS work_yet_to_be_done, 'M3' AS work_commenced, 'M4' AS work_completed,
    'M5' AS work_under_construction, 'M6' AS dwelling_units_commenced,
    'M7' AS dwelling_units_completed, 'M8' AS dwelling_units_under_construction)
USING min(obs_value)
