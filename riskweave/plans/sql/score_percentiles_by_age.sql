SELECT (floor((year(riskDate) - birthYear) / 5) * 5)::INT AS age_band, count(*) AS readings,
    count(DISTINCT customer) AS customers, quantile_cont(score::DOUBLE, 0.1) AS p10,
    quantile_cont(score::DOUBLE, 0.5) AS p50, quantile_cont(score::DOUBLE, 0.9) AS p90
FROM readings
JOIN current_years USING (customer)
GROUP BY ALL
