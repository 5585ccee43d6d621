SELECT title, occurred_at, manufacturer_name, address_postal AS postal, date_key, model FROM facts
