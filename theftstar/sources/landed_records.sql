-- The elements of the incidents array of every usable response, as feed rows.
WITH usable AS (
    SELECT response_id, fetched_at, CAST(json_extract(body, '$.incidents[*]') AS VARCHAR[]) AS elements
    FROM feed_responses
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.incidents') = 'ARRAY' END
), numbered AS (
    SELECT response_id, fetched_at, elements, unnest(range(len(elements))) AS position FROM usable
)
SELECT format('responses/{:019d}.json', response_id) AS landed_file, CAST(position AS INTEGER) AS position,
       fetched_at AS landed_at, nullif(elements[position + 1], 'null') AS record
FROM numbered
