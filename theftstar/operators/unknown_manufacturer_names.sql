SELECT lower(regexp_replace(d.manufacturer_name, '^{{space}}+|{{space}}+$', '', 'g')) AS name,
       count(*) AS reports, count(DISTINCT d.manufacturer_name) AS spellings
FROM quarantine q JOIN parsed_feed p USING (landed_file, position)
JOIN details d ON d.api_url = p.api_url
WHERE q.reason = 'unknown_manufacturer' GROUP BY 1
