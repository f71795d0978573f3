-- Every observation of the usable replies as a delivery, numbered per cube in order of arrival.
-- Uses: reply_observations
SELECT if(region_type IS NULL, 'activity', 'approvals') AS cube_name,
       row_number() OVER (PARTITION BY region_type IS NULL
                          ORDER BY received_at, message_id, record_no) AS obs_id,
       if(region_type IS NULL,
          concat_ws('.', measure, region, price_adj, work_type, sector, building_type, tsest),
          concat_ws('.', measure, sector, work_type, building_type, region_type, region))
           AS series_code,
       replace(time_period, '-Q', 'Q') AS time_period, obs_value,
       if(region_type IS NULL, NULL, replace(lower(dataflow), 'approvals_', '')) AS vintage,
       received_at AS published_at
FROM reply_observations
