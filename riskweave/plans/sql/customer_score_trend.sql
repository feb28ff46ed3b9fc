SELECT customer, count(*) AS readings, regr_slope(score::DOUBLE, days_to_last) AS slope_per_day,
    regr_intercept(score::DOUBLE, days_to_last) AS fitted_last
FROM (SELECT *, riskDate - max(riskDate) OVER (PARTITION BY customer) AS days_to_last FROM readings)
GROUP BY customer
HAVING count(DISTINCT riskDate) >= 3
