WITH saved AS (
    SELECT email,
        any_value(COLUMNS(['customerName', 'phone', 'birthDay']) ORDER BY (msg_ts, partition_id, msg_offset) DESC)
    FROM records
    WHERE set_name = 'Customer' AND email IS NOT NULL
    GROUP BY email
)
SELECT email, coalesce(s.customerName, x.customerName) AS customerName, coalesce(s.phone, x.phone) AS phone,
    coalesce(s.birthDay, x.birthDay) AS birthDay,
    CASE
        WHEN x.email IS NULL THEN 'new'
        WHEN coalesce(s.customerName, x.customerName) IS DISTINCT FROM x.customerName
            OR coalesce(s.phone, x.phone) IS DISTINCT FROM x.phone
            OR coalesce(s.birthDay, x.birthDay) IS DISTINCT FROM x.birthDay THEN 'changed'
        ELSE 'unchanged'
    END AS status
FROM saved AS s
FULL JOIN exported AS x USING (email)
