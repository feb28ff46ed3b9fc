SELECT partition_id, msg_offset, customer, score, birthYear FROM risk_events JOIN current_years USING (customer)
