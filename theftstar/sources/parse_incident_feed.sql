-- Every landed record parsed into typed fields, with the keys it lacks.
-- Integer fields must be JSON integers and text fields JSON strings.
WITH valid AS (
    SELECT landed_file, position, CASE WHEN json_valid(record) THEN record END AS record
    FROM incident_feed
), raw AS (
    SELECT landed_file, position, record, coalesce(json_type(record) = 'OBJECT', false) AS parsed
    FROM valid
), typed AS (
    SELECT landed_file, position, parsed,
           CASE WHEN parsed THEN record END AS rec,
           json_type(CASE WHEN parsed THEN record END, '$.source') AS source_type
    FROM raw
)
SELECT landed_file, position, parsed,
    CASE WHEN parsed AND json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(rec ->> '$.id' AS BIGINT) END AS id,
    CASE WHEN parsed AND json_type(rec, '$.title') = 'VARCHAR' THEN rec ->> '$.title' END AS title,
    CASE WHEN parsed AND json_type(rec, '$.description') = 'VARCHAR'
         THEN rec ->> '$.description' END AS description,
    CASE WHEN parsed AND json_type(rec, '$.address') = 'VARCHAR' THEN rec ->> '$.address' END AS address,
    CASE WHEN parsed AND json_type(rec, '$.occurred_at') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(rec ->> '$.occurred_at' AS BIGINT) END AS occurred_at,
    CASE WHEN parsed AND json_type(rec, '$.updated_at') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(rec ->> '$.updated_at' AS BIGINT) END AS updated_at,
    CASE WHEN parsed AND json_type(rec, '$.type') = 'VARCHAR' THEN rec ->> '$.type' END AS type,
    CASE WHEN parsed AND source_type = 'OBJECT' AND json_type(rec, '$.source.api_url') = 'VARCHAR'
         THEN rec ->> '$.source.api_url' END AS api_url,
    CASE WHEN parsed THEN list_filter([
        CASE WHEN NOT json_exists(rec, '$.id') THEN 'id' END,
        CASE WHEN NOT json_exists(rec, '$.title') THEN 'title' END,
        CASE WHEN NOT json_exists(rec, '$.description') THEN 'description' END,
        CASE WHEN NOT json_exists(rec, '$.address') THEN 'address' END,
        CASE WHEN NOT json_exists(rec, '$.occurred_at') THEN 'occurred_at' END,
        CASE WHEN NOT json_exists(rec, '$.updated_at') THEN 'updated_at' END,
        CASE WHEN NOT json_exists(rec, '$.type') THEN 'type' END,
        CASE WHEN NOT json_exists(rec, '$.source') THEN 'source' END,
        CASE WHEN source_type = 'OBJECT' AND NOT json_exists(rec, '$.source.api_url')
             THEN 'source.api_url' END], lambda k: k IS NOT NULL) END AS absent_keys
FROM typed
