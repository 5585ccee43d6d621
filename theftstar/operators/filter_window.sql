SELECT landed_file, position, id, occurred_at FROM parsed_feed
WHERE occurred_at >= 1577836800 AND occurred_at < 1578268800
