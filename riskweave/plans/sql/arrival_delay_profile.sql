SELECT *,
    sum(d.events) OVER (PARTITION BY sent_date ORDER BY delay_days) / sum(d.events) OVER (PARTITION BY sent_date)
        AS cumulative_share
FROM (
    SELECT msg_ts::DATE AS sent_date, (msg_ts::DATE - riskDate)::INT AS delay_days, count(*) AS events
    FROM risk_events
    WHERE riskDate IS NOT NULL
    GROUP BY ALL
) AS d
