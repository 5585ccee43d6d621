-- Reports rejected for their manufacturer alone that pass with the entry their title names.
WITH named AS (
    SELECT DISTINCT g.title, e.name, e.company_url, e.short_name, e.slug
    FROM guesses g JOIN aliases e ON e.catalog_id = g.catalog_id
), valid AS (
    SELECT c.*, n.name AS found, row_number() OVER (PARTITION BY c.title, c.occurred_at ORDER BY landed_file, position) AS rn
    FROM classified c JOIN named n ON n.title = c.title
    WHERE pre_reason = 'unknown_manufacturer' AND three_parts
      AND NOT (length(n.name) > 50 OR coalesce(length(n.short_name) > 50, false) OR coalesce(length(n.slug) > 50, false)
               OR coalesce(length(n.company_url) > 255, false) OR length(city) > 255 OR length(country) > 255)
      AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.title = c.title AND a.occurred_at = c.occurred_at)
)
SELECT landed_file, position, title, occurred_at, found AS manufacturer_name, postal,
       CAST(strftime(make_timestamp(occurred_at * 1000000), '%Y%m%d') AS INTEGER) AS date_key, frame_model AS model
FROM valid WHERE rn = 1
