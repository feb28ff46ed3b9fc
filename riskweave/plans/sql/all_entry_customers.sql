SELECT partition_id, msg_offset, entry_no::INT AS entry_no, customerName, email, phone, birthDay
FROM (
    SELECT partition_id, msg_offset, unnest(entries) AS entry, unnest(range(len(entries))) AS entry_no
    FROM changes
)
JOIN members ON encoded = (entry ->> '$.element')
WHERE coalesce(customerName, email, phone, birthDay::VARCHAR) IS NOT NULL
