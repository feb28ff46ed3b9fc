WITH arrived AS (
    SELECT source, partition_id, msg_offset, msg_ts,
        if(is_logged, arrival, max(arrival) OVER (PARTITION BY source, partition_id ORDER BY msg_offset)) AS came
    FROM arrivals
), lags AS (
    SELECT source,
        date_trunc('millisecond', max(msg_ts) OVER (PARTITION BY source ORDER BY came, partition_id, msg_offset))
            - msg_ts AS behind
    FROM arrived
)
SELECT source, limit_seconds, count(*) FILTER (behind >= to_seconds(limit_seconds + 1)) AS late_messages,
    count(*) AS messages, late_messages / messages AS late_share
FROM (SELECT *, unnest([0, 60, 600, 3600, 21600, 86400, 259200, 864000]) AS limit_seconds FROM lags)
GROUP BY source, limit_seconds
