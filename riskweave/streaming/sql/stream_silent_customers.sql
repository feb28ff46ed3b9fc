SELECT customer, msg_ts AS silent_since, lead(msg_ts) OVER (PARTITION BY customer ORDER BY msg_ts) AS returned_at
FROM (SELECT DISTINCT customer, msg_ts FROM risk_events WHERE customer IS NOT NULL)
QUALIFY coalesce(returned_at, (SELECT max(msg_ts) FROM risk_events)) > silent_since + INTERVAL 14 DAYS
