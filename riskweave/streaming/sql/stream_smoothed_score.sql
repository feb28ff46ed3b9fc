SELECT customer, count(*) AS readings,
    list_reduce(
        list(score::DOUBLE ORDER BY msg_ts, partition_id, msg_offset), lambda smoothed, s: 0.8 * smoothed + 0.2 * s
    ) AS smoothed_score,
    max(msg_ts) AS last_ts
FROM readings
GROUP BY customer
