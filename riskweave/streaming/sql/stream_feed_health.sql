SELECT source, time_bucket(INTERVAL 15 MINUTES, msg_ts) - to_minutes(minutes_back) AS window_start,
    count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(*) - count(body) AS broken, (count(*) - count(body)) / count(*) AS broken_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM payloads WHERE source <> 'risk_archive')
GROUP BY ALL
