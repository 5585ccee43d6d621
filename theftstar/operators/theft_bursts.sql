WITH o AS (
    SELECT address_postal AS postal, occurred_at,
           CASE WHEN occurred_at - lag(occurred_at) OVER (PARTITION BY address_postal ORDER BY occurred_at) <= 86400
                THEN 0 ELSE 1 END AS new_run
    FROM facts
), r AS (
    SELECT *, sum(new_run) OVER (PARTITION BY postal ORDER BY occurred_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM o
)
SELECT postal, min(occurred_at) AS burst_start, max(occurred_at) AS burst_end, count(*) AS thefts
FROM r GROUP BY postal, run HAVING count(*) >= 3
