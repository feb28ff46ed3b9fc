SELECT unnest(if(greatest(event_ts, record_ts) < TIMESTAMP '2024-02-15', [1], [2, 3])) AS run, key, value
FROM result_messages
WHERE source = 'risk_topic'
