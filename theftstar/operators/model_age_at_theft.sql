SELECT (year(ts) - model_year)::INTEGER AS age, count(*) AS thefts
FROM facts WHERE model_year IS NOT NULL GROUP BY 1
