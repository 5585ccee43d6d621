SELECT p.api_url, f.occurred_at, count(*) AS facts, list(f.title ORDER BY landed_file, position) AS titles
FROM facts f JOIN parsed_feed p USING (landed_file, position)
GROUP BY p.api_url, f.occurred_at HAVING count(*) > 1
