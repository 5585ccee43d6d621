WITH wanted AS (
    SELECT api_url, count(*) AS records, max(updated_at) AS last_updated_at FROM parsed_feed
    WHERE api_url IS NOT NULL AND (list_contains(absent_keys, 'type') OR lower(regexp_replace(type, '^{{space}}+|{{space}}+$', '', 'g')) = 'theft')
    GROUP BY api_url
), judged AS (
    SELECT w.*, d.fetched_at,
           CASE WHEN d.api_url IS NULL THEN 'missing'
                WHEN NOT ok OR len(absent_keys) > 0 OR manufacturer_name IS NULL OR frame_colors IS NULL THEN 'unusable'
                WHEN epoch_us(d.fetched_at) < CAST(last_updated_at AS HUGEINT) * 1000000 THEN 'outdated' END AS reason
    FROM wanted w LEFT JOIN details d ON d.api_url = w.api_url
)
SELECT api_url, reason, records, last_updated_at, fetched_at FROM judged WHERE reason IS NOT NULL
