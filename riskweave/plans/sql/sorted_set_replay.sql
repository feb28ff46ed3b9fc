-- Executes each member's commands one after the other. A null score means that the member is absent.
WITH listed AS (
    SELECT set_name, msg_ts, partition_id, msg_offset, entries IS NULL AS removes, body ->> '$.existType' AS guard,
        if(json_type(body, '$.incr') = 'BOOLEAN', (body -> '$.incr'), (body -> '$.Incr'))::VARCHAR = 'true' AS adds,
        coalesce(entries, list_transform(removed, lambda m: json_object('element', m))) AS items
    FROM decoded_store
),
commands AS (
    SELECT *,
        try_cast(list_filter(
            [(item -> '$.score'), (item -> '$.Score')],
            lambda s: json_type(s) IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (s ->> '$') IN ('NaN', 'Infinity', '-Infinity')
        )[1] ->> '$' AS FLOAT)::DOUBLE AS score
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS item_no FROM listed)
    JOIN base64_texts ON encoded = (item ->> '$.element')
),
replayed AS (
    SELECT set_name, text AS member,
        list_reduce(
            list({score: score, removes: removes, guard: guard, adds: adds}
                ORDER BY msg_ts, partition_id, msg_offset, item_no),
            lambda state, command: struct_update(command, score := CASE
                WHEN command.removes THEN NULL
                WHEN command.guard = if(state.score IS NULL, 'XX', 'NX') THEN state.score
                WHEN command.adds THEN coalesce(state.score, 0) + command.score
                ELSE command.score
            END),
            {score: NULL::DOUBLE, removes: true, guard: '', adds: false}
        ).score AS member_score
    FROM commands
    WHERE set_name IS NOT NULL AND text IS NOT NULL AND (removes OR isfinite(score))
    GROUP BY set_name, text
)
SELECT * FROM replayed WHERE member_score IS NOT NULL
