SELECT ['cell', 'decade', 'month', 'all'][grouping(birth_decade, risk_month) + 1] AS level, birth_decade,
    risk_month, count(*) AS readings, count(DISTINCT customer) AS customers, avg(score::DOUBLE) AS mean_score
FROM (
    SELECT customer, score, birthYear // 10 * 10 AS birth_decade, date_trunc('month', riskDate)::DATE AS risk_month
    FROM readings
    JOIN current_years USING (customer)
)
GROUP BY CUBE (birth_decade, risk_month)
HAVING count(*) > 0
