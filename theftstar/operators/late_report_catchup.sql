WITH t AS (
    SELECT title, occurred_at,
           1514764800 + 432000 * CAST(floor((occurred_at - 1514764800) / 432000.0) AS BIGINT) AS event_window_from,
           CAST(regexp_extract(landed_file, 'window=(\d+)', 1) AS BIGINT) AS landed_window_from
    FROM accepted
)
SELECT title, occurred_at, event_window_from, landed_window_from,
       (landed_window_from - event_window_from) // 432000 AS windows_late
FROM t WHERE landed_window_from > event_window_from
