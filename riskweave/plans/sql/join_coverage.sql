WITH saved AS (
    SELECT email, count(*) AS saves, min(msg_ts) AS first_record_ts FROM records GROUP BY email
)
SELECT coalesce(saved.email, e.customer) AS email, count(e.customer) AS events, coalesce(saves, 0) AS records,
    count(e.customer) * coalesce(saves, 0) AS joined_rows, first_record_ts,
    count(*) FILTER (e.msg_ts < first_record_ts) AS early_events
FROM risk_events AS e
FULL JOIN saved ON saved.email = e.customer
WHERE coalesce(saved.email, e.customer) IS NOT NULL
GROUP BY 1, saves, first_record_ts
