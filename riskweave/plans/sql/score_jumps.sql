SELECT partition_id, msg_offset, customer, riskDate, score, quantile_disc(score, 0.5) OVER recent AS baseline
FROM readings
WINDOW recent AS (
    PARTITION BY customer ORDER BY riskDate, msg_ts, partition_id, msg_offset
    ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 9 AND abs(score::DOUBLE - baseline::DOUBLE) >= 10
