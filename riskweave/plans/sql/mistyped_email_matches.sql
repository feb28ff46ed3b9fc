-- DuckDB's levenshtein counts bytes, so edits are spelt out as texts with one character taken away.
WITH known AS (SELECT DISTINCT email FROM records WHERE email IS NOT NULL),
strays AS (
    SELECT customer, count(*) AS events
    FROM risk_events
    ANTI JOIN known ON email = customer
    WHERE customer IS NOT NULL
    GROUP BY customer
),
known_cuts AS (
    SELECT email, i, left(email, i) || substr(email, i + 2) AS rest
    FROM (SELECT email, unnest(range(length(email))) AS i FROM known)
),
stray_cuts AS (
    SELECT customer, i, left(customer, i) || substr(customer, i + 2) AS rest
    FROM (SELECT customer, unnest(range(length(customer))) AS i FROM strays)
),
pairs AS (
    SELECT customer, email FROM stray_cuts JOIN known_cuts USING (i, rest)
    UNION
    SELECT customer, email FROM stray_cuts JOIN known ON email = rest
    UNION
    SELECT customer, email FROM strays JOIN known_cuts ON customer = rest
)
SELECT customer, email, strays.events, (count(*) OVER (PARTITION BY customer))::INT AS candidates
FROM pairs
JOIN strays USING (customer)
