-- The latest detail response per URL, parsed into the bike fields.
WITH latest AS (
    SELECT api_url, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
    FROM bike_details GROUP BY api_url
), checked AS (
    SELECT api_url, fetched_at,
           CASE WHEN json_valid(body) THEN body END AS body
    FROM latest
), flagged AS (
    SELECT api_url, fetched_at,
           coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.bikes') = 'OBJECT', false) AS ok,
           body
    FROM checked
)
SELECT api_url, fetched_at, ok,
    CASE WHEN ok AND json_type(body, '$.bikes.manufacturer_name') = 'VARCHAR'
         THEN body ->> '$.bikes.manufacturer_name' END AS manufacturer_name,
    CASE WHEN ok AND json_type(body, '$.bikes.frame_model') = 'VARCHAR'
         THEN body ->> '$.bikes.frame_model' END AS frame_model,
    CASE WHEN ok AND json_type(body, '$.bikes.year') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(body ->> '$.bikes.year' AS INTEGER)
         WHEN ok AND json_type(body, '$.bikes.year') = 'VARCHAR'
              AND regexp_full_match(body ->> '$.bikes.year', '[0-9]+')
              THEN TRY_CAST(body ->> '$.bikes.year' AS INTEGER) END AS year,
    CASE WHEN ok AND json_type(body, '$.bikes.frame_colors') = 'ARRAY'
         THEN json_extract_string(body, '$.bikes.frame_colors[*]') END AS frame_colors,
    CASE WHEN ok THEN list_filter([
        CASE WHEN NOT json_exists(body, '$.bikes.manufacturer_name') THEN 'manufacturer_name' END,
        CASE WHEN NOT json_exists(body, '$.bikes.frame_model') THEN 'frame_model' END,
        CASE WHEN NOT json_exists(body, '$.bikes.year') THEN 'year' END,
        CASE WHEN NOT json_exists(body, '$.bikes.frame_colors') THEN 'frame_colors' END],
        lambda k: k IS NOT NULL) END AS absent_keys
FROM flagged
