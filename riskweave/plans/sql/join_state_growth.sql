WITH held AS (
    SELECT 'risk_topic' AS source, msg_ts, msg_ts + INTERVAL 1 HOUR AS needed_until, 1 AS copies, customer AS email
    FROM risk_events
    WHERE customer IS NOT NULL
    UNION ALL
    -- With up to 80 shuffle partitions, a record is held in eight shares.
    SELECT 'store_topic', msg_ts, msg_ts + INTERVAL 720 HOUR, 8, email FROM records WHERE email IS NOT NULL
), newest AS (
    SELECT msg_ts::DATE AS sent_date,
        max(max(msg_ts) FILTER (source = 'risk_topic')) OVER (ORDER BY sent_date) AS risk,
        max(max(msg_ts) FILTER (source = 'store_topic')) OVER (ORDER BY sent_date) AS store
    FROM arrivals
    GROUP BY sent_date
), clocks AS (
    SELECT unnest(['risk_topic', 'store_topic']) AS source, sent_date,
        if(risk IS NULL OR store IS NULL, TIMESTAMP '0001-01-01', date_trunc('millisecond', least(risk, store)))
            - INTERVAL 864001 SECOND AS watermark
    FROM newest
)
SELECT clocks.source, sent_date, count(*) FILTER (msg_ts::DATE = sent_date) AS arrived,
    coalesce(sum(copies), 0)::BIGINT AS held_for_ever,
    coalesce(sum(copies) FILTER (needed_until >= watermark), 0)::BIGINT AS held_in_range,
    coalesce(sum(copies * (96 + 2 * strlen(email))), 0)::BIGINT AS bytes_for_ever,
    coalesce(sum(copies * (96 + 2 * strlen(email))) FILTER (needed_until >= watermark), 0)::BIGINT AS bytes_in_range
FROM clocks
LEFT JOIN held ON held.source = clocks.source AND msg_ts::DATE <= sent_date
GROUP BY clocks.source, sent_date
