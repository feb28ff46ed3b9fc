SELECT gap_hours, count(*) AS payloads, sum(copies - 1)::BIGINT AS resends
FROM (
    SELECT ceil(epoch(max(msg_ts) - min(msg_ts)) / 3600)::BIGINT AS gap_hours, count(*) AS copies
    FROM risk_events
    WHERE customer IS NOT NULL
    GROUP BY msg_value
)
WHERE copies > 1
GROUP BY gap_hours
