SELECT e.partition_id, e.msg_offset, e.customer, e.msg_ts + INTERVAL 24 HOURS AS deadline
FROM risk_events AS e
ANTI JOIN records AS r ON r.email = e.customer AND r.msg_ts <= e.msg_ts + INTERVAL 24 HOURS
WHERE e.customer IS NOT NULL
