WITH latest AS (
    SELECT lower(trim(email, ' ')) AS folded, email, birthYear
    FROM records
    WHERE birthYear IS NOT NULL AND trim(email, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT partition_id, msg_offset, customer, score, email, birthYear
FROM risk_events
JOIN latest ON folded = lower(trim(customer, ' '))
