-- The newest version of each stored report's id, where it is newer than the report.
WITH newest AS (
    SELECT id, updated_at, description, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, landed_file DESC, position DESC) AS rn
    FROM parsed_feed WHERE id IS NOT NULL AND updated_at IS NOT NULL AND NOT list_contains(absent_keys, 'description')
)
SELECT a.title, a.occurred_at, p.id, a.updated_at AS old_updated_at, n.updated_at, n.description
FROM accepted a JOIN parsed_feed p USING (landed_file, position) JOIN newest n ON n.id = p.id AND n.rn = 1
WHERE n.updated_at > a.updated_at
