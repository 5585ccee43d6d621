SELECT address_postal AS postal, count(*) AS reports, min(address_city) AS example_city
FROM accepted WHERE address_postal NOT IN (SELECT postal FROM postal_codes WHERE postal IS NOT NULL)
GROUP BY address_postal
