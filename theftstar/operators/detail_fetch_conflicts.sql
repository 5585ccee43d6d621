SELECT api_url, count(*) AS fetches, count(DISTINCT body) AS versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM bike_details GROUP BY api_url HAVING count(DISTINCT body) >= 2
