SELECT customer, riskDate, count(*) AS day_readings, avg(score::DOUBLE) AS day_mean,
    (sum(count(*)) OVER seven_days)::BIGINT AS week_readings,
    sum(sum(score::DOUBLE)) OVER seven_days / sum(count(*)) OVER seven_days AS week_mean,
    avg(score::DOUBLE) - lag(avg(score::DOUBLE)) OVER (PARTITION BY customer ORDER BY riskDate) AS day_change
FROM readings
GROUP BY customer, riskDate
WINDOW seven_days AS (PARTITION BY customer ORDER BY riskDate RANGE INTERVAL 6 DAYS PRECEDING)
