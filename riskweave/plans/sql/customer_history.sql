WITH saves AS (
    SELECT *, (customerName, phone, birthDay) IS DISTINCT FROM lag((customerName, phone, birthDay)) OVER log AS opens
    FROM records
    WHERE set_name = 'Customer' AND email IS NOT NULL
    WINDOW log AS (PARTITION BY email ORDER BY msg_ts, partition_id, msg_offset)
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY email ORDER BY msg_ts, partition_id, msg_offset))::INT AS version
    FROM saves
)
SELECT email, version, customerName, phone, birthDay, min(msg_ts) AS valid_from,
    lead(min(msg_ts)) OVER (PARTITION BY email ORDER BY version) AS valid_to, count(*) AS saves
FROM numbered
GROUP BY email, version, customerName, phone, birthDay
