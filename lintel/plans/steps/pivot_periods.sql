-- The activity cube with one column per quarter.
-- Uses: current_activity
PIVOT (SELECT * EXCLUDE (quarter_start) REPLACE ('q' || replace(quarter, 'Q', '_') AS quarter)
       FROM current_activity)
ON quarter IN (
    'q2012_1', 'q2012_2', 'q2012_3', 'q2012_4', 'q2013_1', 'q2013_2', 'q2013_3', 'q2013_4',
    'q2014_1', 'q2014_2', 'q2014_3', 'q2014_4', 'q2015_1', 'q2015_2', 'q2015_3', 'q2015_4',
    'q2016_1', 'q2016_2', 'q2016_3', 'q2016_4', 'q2017_1', 'q2017_2', 'q2017_3', 'q2017_4',
    'q2018_1', 'q2018_2', 'q2018_3', 'q2018_4', 'q2019_1', 'q2019_2', 'q2019_3', 'q2019_4',
    'q2020_1', 'q2020_2', 'q2020_3', 'q2020_4', 'q2021_1', 'q2021_2', 'q2021_3', 'q2021_4',
    'q2022_1', 'q2022_2', 'q2022_3', 'q2022_4', 'q2023_1', 'q2023_2', 'q2023_3', 'q2023_4',
    'q2024_1', 'q2024_2')
USING min(obs_value)
