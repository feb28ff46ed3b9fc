SELECT customer, any_value(score) AS score, riskDate,
    if(bool_or(source = 'risk_archive'), 'archive', 'topic') AS origin
FROM usable_payloads
GROUP BY msg_value, customer, riskDate
