SELECT title, occurred_at, address_postal, address_lat, address_lon FROM accepted
WHERE address_lat BETWEEN 43.70 - 0.50 AND 43.70 + 0.50
  AND address_lon BETWEEN -79.40 - 0.50 AND -79.40 + 0.50
