-- Reports published by loading every scheduled window from 2018-01-01 until
-- 2022-08-01: the accepted reports inside those windows.
SELECT *, make_timestamp(occurred_at * 1000000) AS ts,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key
FROM accepted WHERE occurred_at >= 1514764800 AND occurred_at < 1659484800
