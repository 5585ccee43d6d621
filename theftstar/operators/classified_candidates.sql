-- Every candidate theft record with the first reject reason that applies
-- (null when accepted) and the values an accepted report stores.
WITH candidates AS (
    SELECT * FROM parsed_feed
    WHERE NOT parsed OR list_contains(absent_keys, 'type')
       OR lower(regexp_replace(type, '^{{space}}+|{{space}}+$', '', 'g')) = 'theft'
), enriched AS (
    SELECT c.*, d.api_url IS NOT NULL AS has_detail, d.ok AS detail_ok,
           d.manufacturer_name AS detail_manufacturer, d.frame_model, d.year, d.frame_colors,
           d.absent_keys AS detail_absent,
           a.alias IS NOT NULL AS known, a.name AS m_name, a.company_url AS m_url,
           a.frame_maker AS m_frame_maker, a.description AS m_description,
           a.short_name AS m_short_name, a.slug AS m_slug,
           CASE WHEN c.address IS NULL THEN NULL ELSE string_split(c.address, ',') END AS parts
    FROM candidates c
    LEFT JOIN details d ON c.api_url = d.api_url
    LEFT JOIN aliases a
      ON a.alias = lower(regexp_replace(d.manufacturer_name, '^{{space}}+|{{space}}+$', '', 'g'))
), shaped AS (
    SELECT *, coalesce(len(parts) = 3, false) AS three_parts,
           CASE WHEN len(parts) = 3 THEN regexp_replace(parts[1], '^{{space}}+|{{space}}+$', '', 'g') END AS city,
           CASE WHEN len(parts) = 3 THEN upper(substring(replace(parts[2], ' ', ''), 1, 3)) END AS postal,
           CASE WHEN len(parts) = 3 THEN regexp_replace(parts[3], '^{{space}}+|{{space}}+$', '', 'g') END AS country
    FROM enriched
)
SELECT *,
    CASE
      WHEN NOT parsed OR len(absent_keys) > 0 OR api_url IS NULL OR NOT has_detail
           OR NOT coalesce(detail_ok, false) OR coalesce(len(detail_absent) > 0, false)
           OR detail_manufacturer IS NULL OR frame_colors IS NULL THEN 'malformed'
      WHEN title IS NULL OR occurred_at IS NULL OR updated_at IS NULL THEN 'missing_required'
      WHEN NOT known THEN 'unknown_manufacturer'
      WHEN NOT three_parts THEN 'missing_postal'
      WHEN coalesce(length(m_name) > 50, false) OR coalesce(length(m_short_name) > 50, false)
           OR coalesce(length(m_slug) > 50, false) OR coalesce(length(m_url) > 255, false)
           OR coalesce(length(city) > 255, false) OR coalesce(length(country) > 255, false)
           THEN 'too_long'
    END AS pre_reason
FROM shaped
