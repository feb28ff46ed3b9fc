SELECT riskDate, count(*) AS readings, avg(score::DOUBLE) AS mean_score, min(score) AS min_score,
    max(score) AS max_score, count(DISTINCT date_trunc('month', msg_ts))::INT AS loads,
    date_trunc('month', max(msg_ts))::DATE AS last_load, count(*) FILTER (msg_ts::DATE > riskDate) AS late_readings
FROM readings
GROUP BY riskDate
