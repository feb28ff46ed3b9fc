SELECT e.partition_id, e.msg_offset, e.customer, e.score,
    CASE
        WHEN e.customer IN (SELECT email FROM customer_export) THEN 'export_only'
        WHEN lower(trim(e.customer, ' ')) IN (SELECT lower(trim(email, ' ')) FROM records) THEN 'spelling'
        ELSE 'unknown'
    END AS cause
FROM risk_events AS e
ANTI JOIN records AS r ON r.email = e.customer
WHERE e.customer IS NOT NULL
