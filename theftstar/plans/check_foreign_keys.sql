-- Accepted reports whose day key falls outside the default calendar.
SELECT title, occurred_at, 'date_key' AS key_name,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS BIGINT) AS key_value
FROM accepted
WHERE CAST(make_timestamp(occurred_at * 1000000) AS DATE) NOT BETWEEN DATE '2008-01-01' AND DATE '2021-12-31'
