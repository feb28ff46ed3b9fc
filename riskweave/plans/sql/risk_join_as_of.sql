SELECT e.partition_id, e.msg_offset, e.customer, e.score, r.msg_ts AS record_ts, r.birthYear
FROM risk_events AS e
LEFT JOIN records AS r ON r.email = e.customer AND r.msg_ts <= e.msg_ts
WHERE e.customer IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY e.partition_id, e.msg_offset ORDER BY r.msg_ts DESC, r.partition_id DESC, r.msg_offset DESC
) = 1
