-- Accepted reports in a scheduled window that the ledger lacks, unless another successful load covers them.
SELECT g.window_from, title, occurred_at, manufacturer_name, address_postal AS postal,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key, model
FROM accepted JOIN gaps g ON occurred_at >= g.window_from AND occurred_at < g.window_until
WHERE NOT EXISTS (SELECT 1 FROM load_ledger WHERE success AND occurred_at >= loaded_from AND occurred_at < loaded_until)
