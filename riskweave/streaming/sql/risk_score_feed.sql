SELECT customer, score FROM risk_events
