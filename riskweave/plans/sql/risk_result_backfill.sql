SELECT riskDate, key, value
FROM result_messages AS m
WHERE source = 'risk_topic' OR NOT EXISTS (SELECT 1 FROM risk_topic AS t WHERE t.msg_value = m.msg_value)
