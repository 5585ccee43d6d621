WITH c AS (SELECT address_city AS city, manufacturer_name, count(*) AS thefts FROM facts GROUP BY ALL)
SELECT city, manufacturer_name, thefts,
       dense_rank() OVER (PARTITION BY city ORDER BY thefts DESC)::INTEGER AS city_rank
FROM c
