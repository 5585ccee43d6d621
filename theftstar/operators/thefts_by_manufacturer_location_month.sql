SELECT manufacturer_name, address_postal AS postal, year(ts)::INTEGER AS year,
       month(ts)::INTEGER AS month, count(*) AS thefts
FROM facts GROUP BY ALL
