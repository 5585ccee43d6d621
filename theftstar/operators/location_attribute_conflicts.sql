SELECT address_postal AS postal, list_sort(list(DISTINCT address_city)) AS cities, count(*) AS reports
FROM accepted GROUP BY address_postal HAVING count(DISTINCT address_city) >= 2
