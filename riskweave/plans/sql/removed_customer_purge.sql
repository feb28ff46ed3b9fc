WITH removals AS (
    SELECT email, msg_ts, partition_id, msg_offset
    FROM (
        SELECT msg_ts, partition_id, msg_offset, unnest(removed) AS encoded
        FROM decoded_store
        WHERE entries IS NULL AND set_name = 'Customer'
    )
    JOIN members USING (encoded)
    WHERE email IS NOT NULL
)
SELECT email, max(msg_ts) AS removed_at,
    (SELECT count(*) FROM risk_events AS e WHERE e.customer = gone.email) AS deleted_events
FROM removals AS gone
WHERE NOT EXISTS (
    SELECT 1
    FROM records AS r
    WHERE r.email = gone.email
        AND (r.msg_ts, r.partition_id, r.msg_offset) > (gone.msg_ts, gone.partition_id, gone.msg_offset)
)
GROUP BY email
