SELECT model, count(*) AS est_thefts FROM facts WHERE model IS NOT NULL
GROUP BY model HAVING count(*) >= 0.005 * (SELECT count(model) FROM facts)
ORDER BY est_thefts DESC, model LIMIT 20
