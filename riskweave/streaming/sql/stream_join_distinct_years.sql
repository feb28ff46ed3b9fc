SELECT partition_id, msg_offset, customer, score, birthYear
FROM risk_events
JOIN (SELECT DISTINCT email, birthYear FROM records) ON email = customer
