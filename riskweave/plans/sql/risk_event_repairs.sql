-- Takes the first field of each name, so it is right only for payloads whose nested objects come last.
WITH slips AS (
    SELECT partition_id, msg_offset,
        concat_ws(
            ',',
            if(customer IS NULL, 'customer', NULL),
            if(score IS NULL, 'score', NULL),
            if(riskDate IS NULL, 'riskDate', NULL)
        ) AS repairs,
        coalesce(customer, body ->> '$.Customer') AS new_customer,
        coalesce(score, try_cast(regexp_extract(body ->> '$.score', '^-?\d+(\.\d+)?$') AS FLOAT)) AS new_score,
        riskDate,
        coalesce(
            try_strptime(regexp_extract(body ->> '$.riskDate', '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE::VARCHAR,
            strftime(
                epoch_ms(try_cast(regexp_extract(body ->> '$.riskDate', '^\d{13}$') AS BIGINT)), '%Y-%m-%dT%H:%M:%S.%gZ'
            )
        ) AS new_date,
        regexp_replace(
            if(customer IS NULL, regexp_replace(body, '"Customer"', '"customer"'), body),
            '("score"\s*:\s*)"(-?\d+(\.\d+)?)"',
            '\1\2'
        ) AS mended
    FROM risk_events
)
SELECT partition_id, msg_offset, repairs,
    coalesce(regexp_replace(mended, '("riskDate"\s*:\s*)"?[\d/]+"?', '\1"' || new_date || '"'), mended) AS value
FROM slips
WHERE repairs <> '' AND new_customer IS NOT NULL AND isfinite(new_score)
    AND (riskDate IS NOT NULL OR new_date IS NOT NULL)
