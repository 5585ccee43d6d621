-- Accepted reports of the default run's window [2020-06-04, 2020-06-09).
SELECT * FROM accepted WHERE occurred_at >= 1591660800 - 5 * 86400 AND occurred_at < 1591660800
