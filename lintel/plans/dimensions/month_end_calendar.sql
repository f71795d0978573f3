-- The month ends, with the number of series that have a period ending on each.
-- Uses: current_approvals, current_activity
SELECT last_day(first_day) AS month_end, strftime(last_day(first_day), '%d/%m/%Y') AS date_text,
       strftime(first_day, '%Y-%m') AS month,
       year(first_day) || 'Q' || quarter(first_day) AS quarter,
       (SELECT count(*) FROM current_approvals WHERE month_start = first_day) AS approvals_series,
       (SELECT count(*) FROM current_activity WHERE quarter_start = first_day - INTERVAL 2 MONTH)
           AS activity_series
FROM generate_series(DATE '1955-06-01', DATE '2024-12-01', INTERVAL 1 MONTH) months(first_day)
