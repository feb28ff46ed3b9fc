SELECT partition_id, msg_offset, email,
    concat_ws(
        ',',
        if(customerName IS NULL, 'customerName', NULL),
        if(email IS NULL, 'email', NULL),
        if(phone IS NULL, 'phone', NULL),
        if(birthDay IS NULL, 'birthDay', NULL)
    ) AS missing_fields,
    coalesce(email IN (SELECT email FROM records WHERE filled = 4), false) AS ever_complete
FROM records
WHERE filled < 4
