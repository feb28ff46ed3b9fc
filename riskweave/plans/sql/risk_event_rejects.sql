SELECT partition_id, msg_offset,
    CASE
        WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN customer IS NULL THEN 'no_customer'
        WHEN score IS NULL THEN 'no_score'
        WHEN NOT isfinite(score) THEN 'score_not_finite'
        WHEN riskDate IS NULL THEN 'no_date'
    END AS reason,
    octet_length(msg_value)::INT AS payload_bytes
FROM risk_events
WHERE reason IS NOT NULL
