WITH s AS (SELECT landed_file, position, address, string_split(address, ',') AS parts
           FROM parsed_feed WHERE address IS NOT NULL)
SELECT landed_file, position, address, len(parts) = 3 AS three_parts,
    CASE WHEN len(parts) = 3 THEN regexp_replace(parts[1], '^{{space}}+|{{space}}+$', '', 'g') END AS city,
    CASE WHEN len(parts) = 3 THEN upper(substring(replace(parts[2], ' ', ''), 1, 3)) END AS postal,
    CASE WHEN len(parts) = 3 THEN regexp_replace(parts[3], '^{{space}}+|{{space}}+$', '', 'g') END AS country
FROM s
