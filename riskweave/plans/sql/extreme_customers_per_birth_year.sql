WITH means AS (
    SELECT birthYear, customer, count(*) AS readings, sum(score::DOUBLE) / count(*) AS mean_score,
        unnest(['low', 'high']) AS side
    FROM readings
    JOIN current_years USING (customer)
    GROUP BY birthYear, customer
    HAVING count(*) >= 5
)
SELECT birthYear, side,
    (row_number() OVER (
        PARTITION BY birthYear, side ORDER BY if(side = 'low', mean_score, -mean_score), customer
    ))::INT AS place,
    customer, means.readings, mean_score
FROM means
QUALIFY place <= 5
