SELECT partition_id, msg_offset, customer, score, birthYear FROM risk_events JOIN exported ON email = customer
