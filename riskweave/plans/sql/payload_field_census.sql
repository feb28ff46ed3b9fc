WITH objects AS (
    SELECT 'risk' AS source, msg_ts, body, ['customer', 'score', 'riskDate'] AS read_names FROM risk_events
    UNION ALL
    SELECT 'change', msg_ts, body, ['key', 'existType', 'ch', 'incr', 'zSetEntries'] FROM store_messages
    UNION ALL
    SELECT 'member', msg_ts, m.body, ['customerName', 'email', 'phone', 'birthDay']
    FROM store_messages
    JOIN member_bodies AS m ON encoded = first_element
),
fields AS (
    SELECT source, msg_ts, read_names, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS found_type
    FROM objects
)
SELECT source, field_name,
    CASE
        WHEN found_type = 'VARCHAR' THEN 'string'
        WHEN found_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(found_type)
    END AS json_type,
    count(*) AS messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
    list_contains(read_names, field_name) AS declared
FROM fields
GROUP BY ALL
