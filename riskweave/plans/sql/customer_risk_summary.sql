WITH numbered AS (
    SELECT *, riskDate - (dense_rank() OVER (PARTITION BY customer ORDER BY riskDate))::INT AS streak_id
    FROM readings
),
streaks AS (SELECT *, count(DISTINCT riskDate) OVER (PARTITION BY customer, streak_id) AS streak FROM numbered)
SELECT customer, count(*) AS readings, count(DISTINCT riskDate) AS active_days, min(riskDate) AS first_date,
    max(riskDate) AS last_date, max(streak)::INT AS longest_streak, avg(score::DOUBLE) AS mean_score,
    min(score) AS min_score, max(score) AS max_score,
    last(score ORDER BY riskDate, msg_ts, partition_id, msg_offset) AS latest_score
FROM streaks
GROUP BY customer
