SELECT id, landed_file, position FROM (
    SELECT id, landed_file, position,
           row_number() OVER (PARTITION BY id ORDER BY landed_file, position) AS rn
    FROM parsed_feed WHERE id IS NOT NULL) WHERE rn = 1
