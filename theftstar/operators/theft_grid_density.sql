SELECT CAST(floor(address_lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(address_lon / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS thefts, count(DISTINCT address_postal) AS postal_areas
FROM facts WHERE address_lat IS NOT NULL AND address_lon IS NOT NULL GROUP BY ALL
