WITH c AS (SELECT address_postal AS postal, count(*) AS thefts FROM facts GROUP BY ALL)
SELECT postal, thefts, thefts / (SELECT count(*) FROM facts) AS share,
       dense_rank() OVER (ORDER BY thefts DESC)::INTEGER AS theft_rank
FROM c
