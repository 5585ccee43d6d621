-- The first valid candidate per (title, occurred_at), as the source layer stores it.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title, occurred_at ORDER BY landed_file, position) AS rn
    FROM classified WHERE pre_reason IS NULL
)
SELECT r.landed_file, r.position, r.title, r.m_name AS manufacturer_name,
       r.m_url AS manufacturer_company_url, r.m_frame_maker AS manufacturer_frame_maker,
       r.m_description AS manufacturer_description, r.m_short_name AS manufacturer_short_name,
       r.m_slug AS manufacturer_slug, r.frame_model AS model, r.year AS model_year,
       array_to_string(list_filter(r.frame_colors, lambda x: x IS NOT NULL), ',') AS model_color,
       r.description, r.city AS address_city, r.postal AS address_postal,
       g.latitude AS address_lat, g.longitude AS address_lon, r.country AS address_country,
       r.occurred_at, r.updated_at
FROM ranked r LEFT JOIN postal_codes g ON g.postal = r.postal
WHERE rn = 1
