WITH s AS (SELECT landed_file, position, string_split(title, ' ') AS raw
           FROM parsed_feed WHERE title IS NOT NULL)
SELECT landed_file, position,
    CASE WHEN regexp_full_match(raw[1], '[0-9]+') THEN list_slice(raw, 2, len(raw)) ELSE raw END AS tokens,
    coalesce(regexp_full_match(raw[1], '[0-9]+'), false) AS year_dropped
FROM s
