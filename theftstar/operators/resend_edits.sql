SELECT p.id, count(*) AS copies, count(DISTINCT f.record) AS versions,
       count(DISTINCT f.record) > 1 AS edited, min(p.landed_file) AS first_file,
       max(p.landed_file) AS last_file
FROM parsed_feed p JOIN incident_feed f USING (landed_file, position)
WHERE p.id IS NOT NULL GROUP BY p.id HAVING count(*) >= 2
