WITH marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY customer ORDER BY msg_ts) + INTERVAL 30 MINUTES AS opens
    FROM readings
)
SELECT customer, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS readings,
    avg(score::DOUBLE) AS mean_score
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer ORDER BY msg_ts) AS sitting FROM marked)
GROUP BY customer, sitting
