WITH outcome AS (
    SELECT landed_file, position, reason FROM quarantine
    UNION ALL SELECT landed_file, position, 'accepted' FROM accepted
), labelled AS (
    SELECT CASE WHEN p.occurred_at IS NOT NULL THEN
               1514764800 + 432000 * CAST(floor((p.occurred_at - 1514764800) / 432000.0) AS BIGINT) END AS window_from,
           CASE WHEN p.parsed AND NOT list_contains(p.absent_keys, 'type')
                     AND coalesce(lower(regexp_replace(p.type, '^{{space}}+|{{space}}+$', '', 'g')) = 'theft', false) = false
                THEN 'filtered' ELSE o.reason END AS label
    FROM parsed_feed p LEFT JOIN outcome o USING (landed_file, position)
)
SELECT window_from, count(*) AS feed_rows,
    count(*) FILTER (WHERE label = 'filtered') AS filtered,
    count(*) FILTER (WHERE label = 'malformed') AS malformed,
    count(*) FILTER (WHERE label = 'missing_required') AS missing_required,
    count(*) FILTER (WHERE label = 'unknown_manufacturer') AS unknown_manufacturer,
    count(*) FILTER (WHERE label = 'missing_postal') AS missing_postal,
    count(*) FILTER (WHERE label = 'too_long') AS too_long,
    count(*) FILTER (WHERE label = 'duplicate') AS duplicate,
    count(*) FILTER (WHERE label = 'accepted') AS accepted
FROM labelled GROUP BY window_from
