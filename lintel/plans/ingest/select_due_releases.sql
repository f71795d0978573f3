-- The files of the release that is due on each run date.
WITH run_dates AS (
    SELECT unnest(['2024-04-30', '2024-08-31', '2024-10-31', '2024-12-15', '2025-01-01'])::DATE
        AS run_date
), due AS (
    SELECT run_date, 'demolitions' AS topic, run_date - INTERVAL 2 MONTH AS due_month FROM run_dates
    UNION ALL
    SELECT run_date, unnest(['value_not_commenced', 'dwellings_not_commenced']),
           date_trunc('quarter', run_date - INTERVAL 6 MONTH) + INTERVAL 2 MONTH
    FROM run_dates
), downloads AS (
    SELECT topic, release_name, file_path, file_id, octet_length(file_bytes) AS size_bytes
    FROM workbook_files
    QUALIFY file_id = max(file_id) OVER (PARTITION BY topic, release_name, file_path)
)
SELECT *
FROM (SELECT run_date, topic, lower(strftime(due_month, '%b-%Y')) AS release_name FROM due)
LEFT JOIN downloads USING (topic, release_name)
