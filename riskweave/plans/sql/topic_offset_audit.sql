WITH steps AS (
    SELECT source, partition_id, msg_offset, msg_offset - lag(msg_offset) OVER arrival AS step,
        epoch_us(max(msg_ts) OVER arrival) - epoch_us(msg_ts) AS micros_behind
    FROM payloads
    WHERE source <> 'risk_archive'
    WINDOW arrival AS (PARTITION BY source, partition_id ORDER BY msg_offset)
)
SELECT source, partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets, count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (micros_behind > 0) AS behind, max(micros_behind) // 1000 AS max_behind_ms
FROM steps
GROUP BY source, partition_id
