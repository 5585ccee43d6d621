-- Facts published by the default run: its window's accepted reports.
SELECT title, occurred_at, manufacturer_name, address_postal AS postal,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key, model
FROM accepted WHERE occurred_at >= 1591660800 - 5 * 86400 AND occurred_at < 1591660800
