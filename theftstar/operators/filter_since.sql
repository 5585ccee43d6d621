SELECT landed_file, position, id, occurred_at FROM parsed_feed
WHERE occurred_at >= 1658707200 - 10 * 86400
