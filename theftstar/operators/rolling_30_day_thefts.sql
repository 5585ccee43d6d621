WITH d AS (SELECT address_postal AS postal, CAST(ts AS DATE) AS day, count(*) AS thefts FROM facts GROUP BY ALL)
SELECT a.postal, strftime(a.day, '%Y-%m-%d') AS day, a.thefts,
       (SELECT sum(b.thefts) FROM d b WHERE b.postal = a.postal
          AND b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day) AS thefts_30d
FROM d a
