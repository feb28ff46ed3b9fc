SELECT birthYear, count(*) AS points, avg(score::DOUBLE) AS mean_score, stddev_samp(score::DOUBLE) AS sd_score,
    min(score) AS min_score, max(score) AS max_score
FROM risk_events
JOIN records ON email = customer
WHERE isfinite(score) AND birthYear IS NOT NULL
GROUP BY birthYear
