SELECT year(ts)::INTEGER AS num_year, month(ts)::INTEGER AS num_month_in_year,
       (week(ts) - week(date_trunc('month', ts)) + 1)::INTEGER AS num_week_in_month, count(*) AS thefts
FROM facts GROUP BY ALL
