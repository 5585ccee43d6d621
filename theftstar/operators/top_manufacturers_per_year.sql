WITH c AS (SELECT year(ts)::INTEGER AS year, manufacturer_name, count(*) AS thefts FROM facts GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY thefts DESC, manufacturer_name) AS theft_rank FROM c)
SELECT year, theft_rank::INTEGER AS theft_rank, manufacturer_name, thefts FROM r WHERE theft_rank <= 10
