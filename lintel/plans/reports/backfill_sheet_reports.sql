-- Trailing-year totals of all archived releases.
-- Uses: trailing_4q_series
SELECT * FROM trailing_4q_series
