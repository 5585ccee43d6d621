SELECT strftime(ts, '%Y-%m') AS month, count(*) AS reports,
       min(updated_at - occurred_at) AS min_delay,
       quantile_disc(updated_at - occurred_at, 0.5) AS median_delay,
       quantile_disc(updated_at - occurred_at, 0.9) AS p90_delay,
       max(updated_at - occurred_at) AS max_delay
FROM facts GROUP BY 1
