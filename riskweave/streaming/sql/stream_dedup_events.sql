SELECT DISTINCT ON (msg_value) customer, score, riskDate FROM risk_events WHERE customer IS NOT NULL
