-- Facts of every accepted report at or above the ledger's watermark.
SELECT title, occurred_at, manufacturer_name, address_postal AS postal,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key, model
FROM accepted
WHERE occurred_at >= (SELECT coalesce(max(loaded_until) FILTER (WHERE success), 1) FROM load_ledger)
