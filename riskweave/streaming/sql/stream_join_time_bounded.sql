SELECT e.customer, e.score, e.msg_ts AS event_ts, r.birthYear, r.msg_ts AS record_ts
FROM risk_events AS e
JOIN records AS r
    ON r.email = e.customer AND r.msg_ts BETWEEN e.msg_ts - INTERVAL 30 DAYS AND e.msg_ts + INTERVAL 1 HOUR
