WITH RECURSIVE sightings AS (
    SELECT email, phone, birthDay FROM records WHERE email IS NOT NULL
    UNION
    SELECT email, phone, birth_day FROM customer_export WHERE email IS NOT NULL
),
links AS (
    SELECT a.email AS one, b.email AS other
    FROM sightings AS a
    JOIN sightings AS b USING (phone, birthDay)
    WHERE regexp_matches(phone, '[1-9]')
),
reach AS (
    SELECT email, email AS reached FROM sightings
    UNION
    SELECT email, other FROM reach JOIN links ON one = reached
)
SELECT email, min(reached) AS group_email, count(DISTINCT reached) AS group_size FROM reach GROUP BY email
