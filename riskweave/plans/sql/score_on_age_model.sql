WITH points AS (
    SELECT avg(year(riskDate) - birthYear) AS x, avg(score::DOUBLE) AS y
    FROM readings
    JOIN current_years USING (customer)
    WHERE year(riskDate) - birthYear BETWEEN 0 AND 120
    GROUP BY customer
),
fitted AS (
    SELECT *, if(count(DISTINCT x) OVER () > 1, regr_intercept(y, x) OVER (), NULL) AS a,
        if(count(DISTINCT x) OVER () > 1, regr_slope(y, x) OVER (), NULL) AS b
    FROM points
)
SELECT count(*) AS customers, min(a) AS intercept, min(b) AS slope, sqrt(avg((y - a - b * x) ** 2)) AS rmse,
    if(count(DISTINCT y) > 1, 1 - avg((y - a - b * x) ** 2) / var_pop(y), NULL) AS r2
FROM fitted
