SELECT *, bins.readings / sum(bins.readings) OVER (PARTITION BY birth_decade) AS share
FROM (
    SELECT birthYear // 10 * 10 AS birth_decade, floor(score::DOUBLE / 2) * 2 + 0.0 AS bin_start,
        count(*) AS readings
    FROM readings
    LEFT JOIN current_years USING (customer)
    GROUP BY ALL
) AS bins
