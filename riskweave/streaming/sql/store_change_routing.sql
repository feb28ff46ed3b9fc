WITH listed AS (
    SELECT partition_id, msg_offset, set_name AS store_key, entries, removed,
        coalesce(list_transform(entries, lambda e: e ->> '$.element'), removed, [body ->> '$.value']) AS found,
        if(len(found) = 0, [NULL], found) AS items
    FROM decoded_store
), items AS (
    SELECT *, regexp_replace(unnest(items), '\s', '', 'g') AS bare, generate_subscripts(items, 1)::INT - 1 AS item_no
    FROM listed
), contents AS (
    SELECT *,
        CASE WHEN regexp_full_match(bare, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
            THEN try(decode(from_base64(bare || repeat('=', (4 - length(bare) % 4) % 4))))
        END AS content
    FROM items
), routed AS (
    SELECT *, CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS body,
        CASE
            WHEN store_key IS NULL OR content IS NULL THEN 'quarantine'
            WHEN entries IS NULL THEN if(removed IS NULL, 'write', 'removal')
            WHEN store_key = 'Customer' THEN 'customer'
            WHEN store_key = 'Exercise' THEN 'exercise'
            ELSE 'other'
        END AS route,
        list_transform(
            ['$.steps', '$.startTime', '$.stopTime'],
            lambda name: CASE WHEN route = 'exercise' AND json_type(body, name) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> name AS BIGINT)
            END
        ) AS numbers
    FROM contents
)
SELECT partition_id, msg_offset, item_no, route, store_key, content,
    CASE route WHEN 'customer' THEN body ->> '$.email' WHEN 'exercise' THEN body ->> '$.customer.email' END AS email,
    numbers[1] AS steps, try(numbers[3] - numbers[2]) AS duration_ms
FROM routed
