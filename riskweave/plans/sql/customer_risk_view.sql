SELECT partition_id, msg_offset, customer, score, riskDate FROM risk_events
