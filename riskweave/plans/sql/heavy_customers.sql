SELECT customer, count(*) AS est_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM risk_events
WHERE customer IS NOT NULL
GROUP BY customer
QUALIFY est_events * 500 >= total_events
