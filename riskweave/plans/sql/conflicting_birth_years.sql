SELECT email, list_sort(list(DISTINCT r.birthYear)) AS birth_years, c.birthYear AS current_year,
    (SELECT count(*) FROM risk_events AS e WHERE e.customer = r.email) AS affected_events
FROM records AS r
JOIN current_years AS c ON c.customer = r.email
WHERE r.birthYear IS NOT NULL
GROUP BY email, c.birthYear
HAVING count(DISTINCT r.birthYear) > 1
