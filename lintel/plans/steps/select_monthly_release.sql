-- The files of the monthly topic that are due on 15 December 2024.
-- Uses: select_due_releases
FROM select_due_releases WHERE run_date = DATE '2024-12-15' AND topic = 'demolitions'
