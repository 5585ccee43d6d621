-- Runs that cannot be loaded as they stand, with the first issue found.
SELECT p.run_id, r.run_time,
    CASE WHEN NOT p.parsed THEN 'unparseable'
         WHEN EXISTS (SELECT 1 FROM runs q WHERE q.parsed AND q.loaded_from = p.loaded_from
                      AND q.loaded_until = p.loaded_until AND q.run_id < p.run_id) THEN 'repeat'
         WHEN r.days_back <> 5 OR r.time_delta <> 5 THEN 'nonstandard_lookback' END AS issue
FROM runs p JOIN load_runs r USING (run_id)
WHERE issue IS NOT NULL
