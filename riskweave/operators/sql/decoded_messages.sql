-- The decoded messages that all other statements build on.
-- DuckDB cannot put U+FFFD in place of bad bytes, so text that is not UTF-8 is null here.
WITH payloads AS (
    SELECT *, CASE WHEN try(json_type(try(decode(msg_value)))) = 'OBJECT' THEN try(decode(msg_value)) END AS body
    FROM (
        SELECT 'risk_topic' AS source, partition_id, msg_offset, msg_value,
            make_timestamp(epoch_us(msg_ts)) AS msg_ts
        FROM risk_topic
        UNION ALL BY NAME
        SELECT 'store_topic' AS source, partition_id, msg_offset, msg_value,
            make_timestamp(epoch_us(msg_ts)) AS msg_ts
        FROM store_topic
        UNION ALL BY NAME
        SELECT DISTINCT 'risk_archive' AS source, file_name, line_no, encode(line_text) AS msg_value
        FROM risk_archive
    )
),
arrivals AS (
    SELECT source, partition_id, msg_offset, msg_ts, arrived_ts IS NOT NULL AS is_logged,
        coalesce(make_timestamp(epoch_us(arrived_ts)), msg_ts) AS arrival
    FROM payloads
    LEFT JOIN (
        SELECT 'risk_topic' AS source, * FROM risk_arrivals UNION SELECT 'store_topic', * FROM store_arrivals
    ) USING (source, partition_id, msg_offset)
    WHERE source <> 'risk_archive'
),
store_messages AS (
    SELECT partition_id, msg_offset, msg_ts, body, body ->> '$.key' AS key,
        CASE WHEN json_type(body, '$.zSetEntries') = 'ARRAY' THEN body -> '$.zSetEntries[*]' END AS entries,
        CASE WHEN json_type(body, '$.zsetEntries') = 'ARRAY' THEN body -> '$.zsetEntries[*]' END AS twins,
        CASE WHEN json_type(body, '$.members') = 'ARRAY' THEN body ->> '$.members[*]' END AS removed,
        body ->> '$.zSetEntries[0].element' AS first_element
    FROM payloads
    WHERE source = 'store_topic'
),
base64_texts AS (
    SELECT encoded,
        CASE WHEN regexp_full_match(bare, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
            THEN try(decode(from_base64(bare || repeat('=', (4 - length(bare) % 4) % 4))))
        END AS text
    FROM (
        SELECT DISTINCT encoded, regexp_replace(encoded, '\s', '', 'g') AS bare
        FROM (
            SELECT unnest(list_concat([key], removed, list_transform(entries, lambda e: e ->> '$.element')))
                AS encoded
            FROM store_messages
        )
    )
),
member_bodies AS (
    SELECT encoded, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM base64_texts
),
dates AS (
    SELECT written,
        try(make_date(parts.y::INT, coalesce(nullif(parts.m, ''), '1')::INT, coalesce(nullif(parts.d, ''), '1')::INT))
            AS day
    FROM (
        SELECT written,
            regexp_extract(written, '^"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?"$', ['y', 'm', 'd']) AS parts
        FROM (
            SELECT (body -> '$.riskDate')::VARCHAR AS written FROM payloads
            UNION
            SELECT (body -> '$.birthDay')::VARCHAR FROM member_bodies
        )
    )
),
risk_payloads AS (
    SELECT payloads.*, body ->> '$.customer' AS customer, dates.day AS riskDate,
        CASE WHEN json_type(body, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (body ->> '$.score') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(body ->> '$.score' AS FLOAT)
        END AS score
    FROM payloads
    LEFT JOIN dates ON dates.written = (body -> '$.riskDate')::VARCHAR
    WHERE source <> 'store_topic'
),
usable_payloads AS (
    SELECT * FROM risk_payloads WHERE customer IS NOT NULL AND isfinite(score) AND riskDate IS NOT NULL
),
risk_events AS (SELECT * FROM risk_payloads WHERE source = 'risk_topic'),
readings AS (SELECT * FROM usable_payloads WHERE source = 'risk_topic'),
members AS (
    SELECT encoded, body ->> '$.customerName' AS customerName, body ->> '$.email' AS email,
        body ->> '$.phone' AS phone, dates.day AS birthDay
    FROM member_bodies
    LEFT JOIN dates ON dates.written = (body -> '$.birthDay')::VARCHAR
),
decoded_store AS (
    SELECT store_messages.*, names.text AS set_name, members.* EXCLUDE (encoded), year(birthDay)::INT AS birthYear,
        list_count([customerName, email, phone, birthDay::VARCHAR]) AS filled
    FROM store_messages
    LEFT JOIN base64_texts AS names ON names.encoded = key
    LEFT JOIN members ON members.encoded = first_element
),
changes AS (SELECT * FROM decoded_store WHERE entries IS NOT NULL),
records AS (SELECT * FROM changes WHERE filled > 0),
current_years AS (
    SELECT email AS customer, last(birthYear ORDER BY msg_ts, partition_id, msg_offset) AS birthYear
    FROM records
    WHERE email IS NOT NULL AND birthYear IS NOT NULL
    GROUP BY email
),
exported AS (
    SELECT email, customer_name AS customerName, phone, birth_day AS birthDay, year(birth_day)::INT AS birthYear
    FROM customer_export
    WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY member_id DESC) = 1
),
result_messages AS (
    SELECT e.source, e.msg_value, e.riskDate, e.msg_ts AS event_ts, r.msg_ts AS record_ts, e.customer AS key,
        [e.partition_id, e.msg_offset] AS event_id, [r.partition_id, r.msg_offset] AS record_id,
        concat(
            '{"customer":', to_json(e.customer),
            ',"score":' || CASE
                WHEN isnan(e.score) THEN '"NaN"'
                WHEN isinf(e.score) THEN if(e.score > 0, '"Infinity"', '"-Infinity"')
                ELSE e.score::VARCHAR
            END,
            ',"email":', to_json(r.email),
            ',"birthYear":' || r.birthYear,
            '}'
        ) AS value
    FROM risk_payloads AS e
    JOIN records AS r ON r.email = e.customer
)
