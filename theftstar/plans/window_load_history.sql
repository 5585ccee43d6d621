-- Per scheduled window: the previous end, and what it loaded first.
WITH windows AS (
    SELECT 1514764800 + 432000 * k AS window_from FROM range(0, 335) t(k)
), tagged AS (
    SELECT *, 1514764800 + 432000 * CAST(floor((occurred_at - 1514764800) / 432000.0) AS BIGINT) AS w
    FROM facts
), first_m AS (SELECT manufacturer_name, min(w) AS w FROM tagged GROUP BY 1),
first_l AS (SELECT address_postal, min(w) AS w FROM tagged GROUP BY 1)
SELECT window_from,
       CASE WHEN window_from = 1514764800 THEN 1 ELSE window_from END AS watermark_before,
       (SELECT count(*) FROM tagged t WHERE t.w = window_from) AS new_facts,
       (SELECT count(*) FROM first_m m WHERE m.w = window_from) AS new_manufacturers,
       (SELECT count(*) FROM first_l l WHERE l.w = window_from) AS new_locations
FROM windows
