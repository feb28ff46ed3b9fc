SELECT partition_id, msg_offset, customer, msg_ts, lag(score, 3) OVER log AS from_score, score
FROM readings
WINDOW log AS (PARTITION BY customer ORDER BY msg_ts, partition_id, msg_offset)
QUALIFY score < lag(score, 1) OVER log
    AND lag(score, 1) OVER log < lag(score, 2) OVER log
    AND lag(score, 2) OVER log < from_score
    AND (from_score < lag(score, 4) OVER log) IS NOT TRUE
