SELECT customer, birthYear, count(score) AS readings,
    last(score ORDER BY msg_ts, partition_id, msg_offset) AS latest_score, max(msg_ts) AS latest_ts
FROM readings
FULL JOIN current_years USING (customer)
GROUP BY ALL
