-- Facts of every accepted report inside at least one parsed run's window.
SELECT title, occurred_at, manufacturer_name, address_postal AS postal,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key, model
FROM accepted a
WHERE EXISTS (SELECT 1 FROM runs r WHERE r.parsed AND a.occurred_at >= r.loaded_from
              AND a.occurred_at < r.loaded_until)
