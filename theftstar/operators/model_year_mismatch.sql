WITH t AS (
    SELECT a.title, a.occurred_at, a.model_year, p.api_url, string_split(a.title, ' ')[1] AS word
    FROM accepted a JOIN parsed_feed p USING (landed_file, position)
)
SELECT title, occurred_at, CAST(word AS INTEGER) AS title_year, model_year, api_url
FROM t WHERE regexp_full_match(word, '(19|20)[0-9][0-9]') AND TRY_CAST(word AS INTEGER) <> model_year
