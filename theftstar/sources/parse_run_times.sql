-- Each run's epoch and window; only exact ISO-8601 times with Z or a +/- offset parse.
WITH m AS (
    SELECT run_id, days_back, time_delta,
           regexp_extract(run_time,
             '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|([+-])(\d{2}):?(\d{2}))$',
             ['y', 'mo', 'd', 'h', 'mi', 's', 'frac', 'zone', 'sign', 'oh', 'om']) AS p
    FROM load_runs
), t AS (
    SELECT run_id, days_back, time_delta,
        CASE WHEN p.y <> '' AND TRY_CAST(p.h AS INT) < 24 AND TRY_CAST(p.mi AS INT) < 60
                  AND TRY_CAST(p.s AS INT) < 60 AND (p.zone = 'Z' OR TRY_CAST(p.om AS INT) < 60)
                  AND TRY_CAST(p.y || '-' || p.mo || '-' || p.d AS DATE) IS NOT NULL
             THEN epoch(TRY_CAST(p.y || '-' || p.mo || '-' || p.d AS DATE))::BIGINT
                  + TRY_CAST(p.h AS BIGINT) * 3600 + TRY_CAST(p.mi AS BIGINT) * 60 + TRY_CAST(p.s AS BIGINT)
                  - CASE WHEN p.zone = 'Z' THEN 0
                         ELSE (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
                              * (TRY_CAST(p.oh AS BIGINT) * 3600 + TRY_CAST(p.om AS BIGINT) * 60) END
        END AS run_epoch
    FROM m
)
SELECT run_id, run_epoch IS NOT NULL AS parsed, run_epoch,
       run_epoch - days_back * 86400 AS loaded_from,
       run_epoch - days_back * 86400 + time_delta * 86400 AS loaded_until
FROM t
