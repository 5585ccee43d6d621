SELECT postal, title, occurred_at, manufacturer_name FROM (
    SELECT address_postal AS postal, title, occurred_at, manufacturer_name,
           row_number() OVER (PARTITION BY address_postal ORDER BY occurred_at, title) AS rn
    FROM facts) WHERE rn = 1
