-- Accepted reports whose key no record passed with at its first judgement.
SELECT a.title, a.occurred_at, a.manufacturer_name, a.landed_file, a.position,
       1514764800 + 432000 * CAST(ceil((epoch_us(f.landed_at) - 1514764800000000) / 432000000000.0) AS BIGINT) AS first_judged_at
FROM accepted a JOIN incident_feed f USING (landed_file, position)
WHERE NOT EXISTS (SELECT 1 FROM first_judged c WHERE c.pre_reason IS NULL AND c.title = a.title AND c.occurred_at = a.occurred_at)
