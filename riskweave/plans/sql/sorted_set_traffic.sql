SELECT key, body ->> '$.existType' AS existType, count(*) AS changes, sum(len(entries))::BIGINT AS entries,
    sum(len(entries[2:]))::BIGINT AS unread_entries, count(*) - count(first_element) AS without_element
FROM changes
GROUP BY ALL
