-- The feed with the time of each record's first judgement as part of its detail URL.
SELECT landed_file, position, landed_at,
       CASE WHEN json_valid(record) THEN
           CASE WHEN json_type(record, '$.source.api_url') = 'VARCHAR' THEN CAST(json_merge_patch(record, json_object('source', json_object('api_url',
               (1514764800 + 432000 * CAST(ceil((epoch_us(landed_at) - 1514764800000000) / 432000000000.0) AS BIGINT))
               || ' ' || (record ->> '$.source.api_url')))) AS VARCHAR) ELSE record END ELSE record END AS record
FROM incident_feed
