SELECT strftime(ts, '%Y-%m') AS month, count(*) AS facts FROM facts GROUP BY 1
