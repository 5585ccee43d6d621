WITH rows AS (
    SELECT CAST(regexp_extract(f.landed_file, 'window=(\d+)', 1) AS BIGINT) AS landed,
           p.occurred_at
    FROM incident_feed f JOIN parsed_feed p USING (landed_file, position)
), ev AS (
    SELECT landed, occurred_at,
           CASE WHEN occurred_at IS NOT NULL THEN
               1514764800 + 432000 * CAST(floor((occurred_at - 1514764800) / 432000.0) AS BIGINT) END AS event
    FROM rows
)
SELECT landed AS landed_window_from, count(*) AS landed_rows,
       count(*) FILTER (WHERE event < landed) AS late_rows,
       coalesce(max((landed - event) // 432000) FILTER (WHERE event < landed), 0)::BIGINT AS max_windows_late
FROM ev GROUP BY landed
