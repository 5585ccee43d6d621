WITH c AS (SELECT year(ts)::INTEGER AS year, manufacturer_name, count(*) AS thefts FROM facts GROUP BY ALL)
SELECT year, manufacturer_name, thefts, thefts / sum(thefts) OVER (PARTITION BY year) AS share FROM c
