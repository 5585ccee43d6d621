SELECT w AS window_from, w + 432000 AS window_until, count(*) AS thefts FROM (
    SELECT 1514764800 + 432000 * CAST(floor((occurred_at - 1514764800) / 432000.0) AS BIGINT) AS w
    FROM accepted) GROUP BY w
