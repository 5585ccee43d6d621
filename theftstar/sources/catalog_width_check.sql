-- Catalogue values wider than the dimension's columns.
SELECT catalog_id, field_name, value_length::INTEGER AS value_length FROM (
    SELECT catalog_id, 'name' AS field_name, length(manufacturer.name) AS value_length, 50 AS width FROM manufacturer_catalog
    UNION ALL SELECT catalog_id, 'short_name', length(manufacturer.short_name), 50 FROM manufacturer_catalog
    UNION ALL SELECT catalog_id, 'slug', length(manufacturer.slug), 50 FROM manufacturer_catalog
    UNION ALL SELECT catalog_id, 'company_url', length(manufacturer.company_url), 255 FROM manufacturer_catalog
) WHERE value_length > width
