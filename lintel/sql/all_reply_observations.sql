-- The observations of the usable replies of both message tables, in any format.
-- Uses: all_replies
WITH parents AS (
    -- The text before the first series holds the flat observations, and has no series key.
    SELECT message_id, regexp_extract(body, 'structureRef="([^"]*)"', 1) AS dataflow,
           string_split(body, '<generic:Series>') AS parts
    FROM all_replies WHERE status = 'usable' AND content_type = 'application/xml'
), elements AS (
    SELECT message_id, dataflow,
           flatten([[regexp_extract(part, '(?s)<generic:SeriesKey>.*?</generic:SeriesKey>') || obs
                     FOR obs IN regexp_extract_all(part, '(?s)<generic:Obs>.*?</generic:Obs>')]
                    FOR part IN parts]) AS found
    FROM parents
), tags AS (
    SELECT message_id, dataflow, generate_subscripts(found, 1) AS record_no,
           regexp_extract_all(
               replace(
                   replace(unnest(found), '<generic:ObsValue ', '<generic:Value id="OBS_VALUE" '),
                   '<generic:ObsDimension ', '<generic:Value id="TIME_PERIOD" '),
               '<generic:Value [^>]*>') AS pairs
    FROM elements
), bodies AS (
    SELECT message_id,
           regexp_extract_all(ltrim(body, chr(65279)), '(?:[^"\r\n]|"[^"]*")+') AS found
    FROM all_replies WHERE status = 'usable' AND content_type = 'text/csv'
), records AS (
    SELECT message_id, record_no,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
    FROM (SELECT message_id, generate_subscripts(found, 1) - 1 AS record_no, unnest(found) AS record
          FROM bodies)
), named AS (
    SELECT message_id, record_no, dataflow,
           map([regexp_extract(p, ' id="([^"]*)"', 1) FOR p IN pairs],
               [replace(regexp_extract(p, ' value="([^"]*)"', 1), '&amp;', '&') FOR p IN pairs])
               AS field
    FROM tags
    UNION ALL
    SELECT message_id, r.record_no, NULL, map(h.fields, list_resize(r.fields, len(h.fields)))
    FROM records r JOIN records h USING (message_id)
    WHERE h.record_no = 0 AND r.record_no > 0 AND len(r.fields) = len(h.fields)
)
SELECT message_id, request_id, received_at, content_type, record_no::INT AS record_no,
       coalesce(dataflow, regexp_extract(field['DATAFLOW'], ':([^(]*)\(', 1)) AS dataflow,
       field['MEASURE'] AS measure, field['REGION'] AS region, field['REGION_TYPE'] AS region_type,
       coalesce(field['WORK_TYPE'], field['BLD_WORK_TYPE']) AS work_type,
       coalesce(field['SECTOR'], field['SECTOR_OWN']) AS sector,
       coalesce(field['BUILDING_TYPE'], field['TYPE_BLDG']) AS building_type,
       field['PRICE_ADJ'] AS price_adj, field['TSEST'] AS tsest,
       field['FREQ'] AS freq, field['TIME_PERIOD'] AS time_period,
       CASE WHEN isfinite(TRY_CAST(field['OBS_VALUE'] AS DOUBLE))
            THEN TRY_CAST(field['OBS_VALUE'] AS DOUBLE) END AS obs_value,
       field['OBS_STATUS'] AS obs_status, field['OBS_COMMENT'] AS obs_comment, of_states
FROM named JOIN all_replies USING (message_id)
