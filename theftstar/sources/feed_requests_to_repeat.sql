SELECT request_url, count(*) AS attempts, max(fetched_at) AS last_fetched_at
FROM feed_responses GROUP BY request_url
HAVING NOT bool_or(coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.incidents') = 'ARRAY' END, false))
