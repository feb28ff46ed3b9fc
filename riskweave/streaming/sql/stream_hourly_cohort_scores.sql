SELECT date_trunc('hour', msg_ts) AS hour_start, birthYear // 10 * 10 AS birth_decade, count(*) AS readings,
    avg(score::DOUBLE) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM readings
LEFT JOIN exported ON email = customer
GROUP BY ALL
