SELECT a.address_postal AS postal, count(*) AS reports, any_value(g.postal) IS NOT NULL AS found,
       any_value(g.latitude) AS latitude, any_value(g.longitude) AS longitude
FROM accepted a LEFT JOIN postal_codes g ON g.postal = a.address_postal
GROUP BY a.address_postal
