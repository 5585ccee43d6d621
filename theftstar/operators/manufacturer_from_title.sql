WITH titles AS (SELECT DISTINCT title FROM parsed_feed WHERE title IS NOT NULL),
tok AS (
    SELECT title, CASE WHEN regexp_full_match(raw[1], '[0-9]+') THEN list_slice(raw, 2, len(raw))
                       ELSE raw END AS tokens
    FROM (SELECT title, string_split(title, ' ') AS raw FROM titles)
),
pre AS (
    SELECT title, n, lower(regexp_replace(array_to_string(list_slice(tokens, 1, n), ' '),
                                          '^{{space}}+|{{space}}+$', '', 'g')) AS prefix
    FROM tok, range(1, len(tokens) + 1) r(n)
),
hit AS (
    SELECT p.title, p.n, a.catalog_id, a.name,
           row_number() OVER (PARTITION BY p.title ORDER BY p.n) AS rn
    FROM pre p JOIN aliases a ON a.alias = p.prefix
)
SELECT t.title, h.catalog_id, h.name AS manufacturer_name, h.n::INTEGER AS prefix_tokens
FROM titles t LEFT JOIN hit h ON h.title = t.title AND h.rn = 1
