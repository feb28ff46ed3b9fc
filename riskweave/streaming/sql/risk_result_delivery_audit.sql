SELECT key, count(*) AS expected, count(*) + count(repeated) AS delivered, 0::BIGINT AS missing,
    count(repeated) AS surplus
FROM (
    SELECT key, if(greatest(event_ts, record_ts) >= TIMESTAMP '2024-02-15', true, NULL) AS repeated
    FROM result_messages
    WHERE source = 'risk_topic'
)
GROUP BY key
