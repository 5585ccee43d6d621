SELECT a.title, a.occurred_at, p.api_url, d.fetched_at, a.updated_at
FROM accepted a JOIN parsed_feed p USING (landed_file, position) JOIN details d ON d.api_url = p.api_url
WHERE epoch_us(d.fetched_at) < CAST(a.updated_at AS HUGEINT) * 1000000
