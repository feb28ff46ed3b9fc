SELECT customer, score, email, birthYear FROM risk_events JOIN records ON email = customer
