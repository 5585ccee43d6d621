SELECT d.manufacturer_name, count(*) AS bikes, any_value(a.alias) IS NOT NULL AS exists,
       any_value(a.catalog_id) AS catalog_id
FROM details d LEFT JOIN aliases a
  ON a.alias = lower(regexp_replace(d.manufacturer_name, '^{{space}}+|{{space}}+$', '', 'g'))
WHERE d.manufacturer_name IS NOT NULL
GROUP BY d.manufacturer_name
