WITH thefts AS (
    SELECT row_number() OVER () AS number, place.lat AS lat, place.lon AS lon, occurred_at // 86400 AS day
    FROM (SELECT f.occurred_at, arg_min({'lat': address_lat, 'lon': address_lon}, (landed_file, position)) AS place
          FROM facts f JOIN parsed_feed p USING (landed_file, position) GROUP BY p.api_url, f.occurred_at)
    WHERE isfinite(place.lat) AND isfinite(place.lon)),
pairs AS (
    SELECT abs(a.day - b.day) AS apart, round(2 * 6371 * asin(sqrt(least(1, power(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))), 6) AS km
    FROM thefts a JOIN thefts b ON a.number < b.number),
banded AS (
    SELECT CASE WHEN km <= 0 THEN 0 WHEN km <= 1 THEN 1 WHEN km <= 2 THEN 2 WHEN km <= 5 THEN 5 END AS km_to,
           CASE WHEN apart <= 7 THEN 7 WHEN apart <= 14 THEN 14 WHEN apart <= 21 THEN 21 WHEN apart <= 28 THEN 28 END AS days_to,
           count(*) AS pairs
    FROM pairs GROUP BY ALL),
bands AS (SELECT * FROM unnest([0, 1, 2, 5]) k(km_to), unnest([7, 14, 21, 28]) d(days_to))
SELECT km_to, days_to,
       CAST(coalesce((SELECT sum(pairs) FROM banded b WHERE b.km_to = g.km_to AND b.days_to = g.days_to), 0) AS BIGINT) AS pairs,
       coalesce((SELECT sum(pairs) FROM banded b WHERE b.km_to = g.km_to)::DOUBLE
                * (SELECT sum(pairs) FROM banded b WHERE b.days_to = g.days_to) / (SELECT sum(pairs) FROM banded), 0) AS expected
FROM bands g
