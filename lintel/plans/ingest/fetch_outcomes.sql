-- What each request asked for and how it ended.
-- Uses: replies
WITH requests AS (
    SELECT request_id, count(DISTINCT attempt)::INT AS attempts, max(attempt) AS last_attempt,
           string_split(split_part(first(request_url ORDER BY attempt, message_id), '?', 1), '/')
               AS segments,
           first(message_id ORDER BY attempt, message_id)
               FILTER (status = 'usable' AND attempt BETWEEN 1 AND 3) AS loaded_message_id
    FROM replies
    GROUP BY request_id
)
SELECT request_id, string_split(segments[6], ',')[2] AS dataflow, segments[7] AS series_key,
       attempts,
       CASE WHEN loaded_message_id IS NOT NULL THEN 'loaded'
            WHEN last_attempt >= 3 THEN 'skipped' ELSE 'pending' END AS outcome,
       loaded_message_id
FROM requests
