SELECT partition_id, msg_offset,
    CASE WHEN twins IS NULL THEN 'twin_missing' WHEN entries IS NULL THEN 'twin_only' ELSE 'different' END AS kind,
    len(entries)::INT AS read_entries, len(twins)::INT AS twin_entries
FROM store_messages
WHERE list_transform(entries, lambda e: e ->> '$.element')
    IS DISTINCT FROM list_transform(twins, lambda e: e ->> '$.element')
