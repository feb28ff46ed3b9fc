SELECT partition_id, msg_offset, key, body ->> '$.existType' AS existType,
    CASE WHEN json_type(body, '$.ch') = 'BOOLEAN' THEN (body ->> '$.ch') = 'true' END AS ch,
    CASE WHEN json_type(body, '$.incr') = 'BOOLEAN' THEN (body ->> '$.incr') = 'true' END AS incr,
    list_transform(entries, lambda e: {
        element: e ->> '$.element',
        score: CASE WHEN json_type(e, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (e ->> '$.score') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(e ->> '$.score' AS FLOAT)
        END
    }) AS zSetEntries
FROM changes
