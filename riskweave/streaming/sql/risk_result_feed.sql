SELECT key, value FROM result_messages WHERE source = 'risk_topic'
