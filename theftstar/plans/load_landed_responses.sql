-- The first valid record per (title, occurred_at) that no stored report has.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title, occurred_at ORDER BY landed_file, position) AS rn
    FROM classified c WHERE pre_reason IS NULL
      AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.title = c.title AND a.occurred_at = c.occurred_at)
)
SELECT CAST(regexp_extract(landed_file, '\d+') AS BIGINT) AS response_id, position, title, occurred_at, m_name AS manufacturer_name,
       postal, CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key, frame_model AS model
FROM ranked WHERE rn = 1
