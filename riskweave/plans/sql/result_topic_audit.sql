WITH copies AS (
    SELECT key, count(*) FILTER (is_due) AS due, count(*) FILTER (NOT is_due) AS sent
    FROM (
        SELECT key, encode(value) AS value, true AS is_due FROM result_messages WHERE source = 'risk_topic'
        UNION ALL
        SELECT decode(msg_key), msg_value, false FROM result_topic
    )
    GROUP BY key, value
)
SELECT key, sum(due)::BIGINT AS expected, sum(sent)::BIGINT AS delivered,
    sum(greatest(due - sent, 0))::BIGINT AS missing, sum(greatest(sent - due, 0))::BIGINT AS surplus
FROM copies
GROUP BY key
