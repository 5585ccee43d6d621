-- After every landed file: a fact for every accepted report.
SELECT title, occurred_at, manufacturer_name, address_postal AS postal,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key, model
FROM accepted
