-- Normalised name, short name and slug of each catalogue entry; per alias the
-- entry offering it at the lowest level, then the lowest catalog_id.
WITH offers AS (
    SELECT catalog_id, manufacturer AS m, o.level,
           lower(regexp_replace(o.raw, '^{{space}}+|{{space}}+$', '', 'g')) AS alias
    FROM manufacturer_catalog,
         unnest([{'level': 1, 'raw': manufacturer.name},
                 {'level': 2, 'raw': manufacturer.short_name},
                 {'level': 3, 'raw': manufacturer.slug}]) AS t(o)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY alias ORDER BY level, catalog_id) AS rn
    FROM offers WHERE alias IS NOT NULL AND alias <> ''
)
SELECT alias, CAST(level AS INTEGER) AS level, catalog_id, m.name AS name,
       m.company_url AS company_url, m.frame_maker AS frame_maker,
       m.description AS description, m.short_name AS short_name, m.slug AS slug
FROM ranked WHERE rn = 1
