SELECT title, occurred_at,
    CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key_utc,
    CAST(strftime(timezone('America/Toronto', to_timestamp(occurred_at)), '%Y%m%d') AS INTEGER) AS date_key_local
FROM accepted
