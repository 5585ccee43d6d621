WITH c AS (SELECT manufacturer_name, year(ts)::INTEGER AS year, count(*) AS thefts FROM facts GROUP BY ALL)
SELECT a.manufacturer_name, a.year, a.thefts, coalesce(b.thefts, 0) AS prior_thefts,
       a.thefts - coalesce(b.thefts, 0) AS yoy_change
FROM c a LEFT JOIN c b ON b.manufacturer_name = a.manufacturer_name AND b.year = a.year - 1
