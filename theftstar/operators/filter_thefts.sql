SELECT landed_file, position, id, type FROM parsed_feed
WHERE lower(regexp_replace(type, '^{{space}}+|{{space}}+$', '', 'g')) = 'theft'
