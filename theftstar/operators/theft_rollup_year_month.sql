SELECT 'month' AS grain, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, count(*) AS thefts FROM facts GROUP BY 2, 3
UNION ALL SELECT 'year', year(ts)::INTEGER, NULL, count(*) FROM facts GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM facts
