WITH weeks AS (
    SELECT customer, date_trunc('week', riskDate)::DATE AS monday,
        min(date_trunc('week', riskDate)::DATE) OVER (PARTITION BY customer) AS cohort_week
    FROM usable_payloads
),
sizes AS (SELECT cohort_week, count(DISTINCT customer) AS size FROM weeks GROUP BY cohort_week)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, count(DISTINCT customer) AS active_customers,
    count(DISTINCT customer) / size AS retained
FROM weeks
JOIN sizes USING (cohort_week)
GROUP BY cohort_week, monday, size
