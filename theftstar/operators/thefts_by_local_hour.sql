SELECT isodow(timezone('America/Toronto', to_timestamp(occurred_at)))::INTEGER AS weekday,
       hour(timezone('America/Toronto', to_timestamp(occurred_at)))::INTEGER AS hour, count(*) AS thefts
FROM facts GROUP BY ALL
