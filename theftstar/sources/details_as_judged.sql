-- Every detail response known at each time of judgement, the time being part of its URL.
WITH times AS (
    SELECT DISTINCT 1514764800 + 432000 * CAST(ceil((epoch_us(landed_at) - 1514764800000000) / 432000000000.0) AS BIGINT) AS known_at
    FROM incident_feed
)
SELECT known_at || ' ' || api_url AS api_url, fetched_at, body
FROM times JOIN bike_details ON epoch_us(fetched_at) <= known_at * 1000000
