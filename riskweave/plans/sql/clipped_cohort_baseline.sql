WITH RECURSIVE clipping AS (
    SELECT birthYear, count(*) AS total, 0 AS passes, list(score::DOUBLE) AS scores
    FROM readings
    JOIN current_years USING (customer)
    GROUP BY birthYear
    UNION ALL
    SELECT birthYear, total, passes + 1, list_filter(scores, lambda s: abs(s - mean) <= 3 * sd) AS remaining
    FROM (SELECT *, list_avg(scores) AS mean, list_stddev_pop(scores) AS sd FROM clipping)
    WHERE len(remaining) < len(scores)
)
SELECT birthYear, total AS readings, len(scores) AS kept, passes AS rounds, list_avg(scores) AS mean_score,
    list_stddev_pop(scores) AS sd_score
FROM clipping
QUALIFY passes = max(passes) OVER (PARTITION BY birthYear)
