SELECT coalesce(split_part(set_name, ':', 1), '') AS key_family,
    CASE
        WHEN body IS NULL THEN 'not_object'
        WHEN entries IS NULL THEN 'no_entries'
        WHEN first_element IS NULL THEN 'no_element'
        WHEN text IS NULL THEN 'bad_base64'
        WHEN filled = 0 THEN 'not_customer'
        WHEN filled < 4 THEN 'partial'
        ELSE 'complete'
    END AS outcome,
    count(*) AS messages
FROM decoded_store
LEFT JOIN base64_texts ON encoded = first_element
GROUP BY ALL
