WITH due AS (
    SELECT key, value, min(greatest(e.arrival, r.arrival)) AS due
    FROM result_messages
    JOIN arrivals AS e ON e.source = 'risk_topic' AND [e.partition_id, e.msg_offset] = event_id
    JOIN arrivals AS r ON r.source = 'store_topic' AND [r.partition_id, r.msg_offset] = record_id
    GROUP BY key, value
), waits AS (
    SELECT date_trunc('hour', due) AS due_hour, floor((min(epoch_us(msg_ts)) - epoch_us(due)) / 1000)::BIGINT AS wait
    FROM due
    LEFT JOIN result_topic ON msg_key = encode(key) AND msg_value = encode(value)
    GROUP BY key, value, due
)
SELECT due_hour, count(*) AS results, count(*) - count(wait) AS unpublished,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS p50_ms,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 99 + 99) // 100] AS p99_ms,
    max(wait) AS max_ms
FROM waits
GROUP BY due_hour
