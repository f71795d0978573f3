-- The distinct messages. SQL has no XML parser, so a body that reaches its end counts as whole.
SELECT DISTINCT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN content_type = 'text/csv' AND body IS NOT NULL THEN 'usable'
            WHEN content_type = 'application/xml'
                 AND regexp_matches(body, '</message:GenericData>\s*$') THEN 'usable'
            ELSE 'malformed' END AS status
FROM (SELECT *, false AS of_states FROM cube_messages
      UNION ALL BY NAME
      SELECT *, true AS of_states FROM state_messages)
