SELECT file_name, count(*) AS line_count, count(*) - count(line.body) AS corrupt,
    count(line.body) - count(usable.body) AS incomplete, count(usable.body) AS loaded,
    min(usable.riskDate) AS first_date, max(usable.riskDate) AS last_date
FROM risk_payloads AS line
LEFT JOIN usable_payloads AS usable USING (file_name, line_no)
WHERE line.source = 'risk_archive'
GROUP BY file_name
