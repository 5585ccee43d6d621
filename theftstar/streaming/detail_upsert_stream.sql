SELECT api_url, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
FROM bike_details GROUP BY api_url
