WITH c AS (
    SELECT DISTINCT f.title, f.occurred_at, unnest(d.frame_colors) AS color
    FROM facts f JOIN parsed_feed p USING (landed_file, position)
    JOIN details d ON d.api_url = p.api_url
)
SELECT color, count(*) AS thefts FROM c WHERE color IS NOT NULL GROUP BY color
