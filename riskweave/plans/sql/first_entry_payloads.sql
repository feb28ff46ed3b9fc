SELECT partition_id, msg_offset, set_name, first_element AS encodedCustomer, text AS customer_json
FROM changes
LEFT JOIN base64_texts ON encoded = first_element
