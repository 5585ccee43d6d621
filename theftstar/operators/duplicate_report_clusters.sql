WITH v AS (SELECT * FROM classified WHERE pre_reason IS NULL),
w AS (SELECT title, occurred_at, landed_file, position,
             row_number() OVER (PARTITION BY title, occurred_at ORDER BY landed_file, position) AS rn
      FROM v)
SELECT v.title, v.occurred_at, count(*) AS copies, count(DISTINCT v.id) AS distinct_ids,
       any_value(w.landed_file) AS winner_file, any_value(w.position) AS winner_position
FROM v JOIN w ON w.title = v.title AND w.occurred_at = v.occurred_at AND w.rn = 1
GROUP BY v.title, v.occurred_at HAVING count(*) >= 2
