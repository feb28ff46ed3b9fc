SELECT email,
    '{"key":"Q3VzdG9tZXI=","existType":"NONE","ch":false,"incr":false,"zSetEntries":[{"element":"'
    || to_base64(encode('{' || concat_ws(
        ',',
        '"customerName":' || to_json(customerName),
        '"email":' || to_json(email),
        '"phone":' || to_json(phone),
        '"birthDay":' || to_json(birthDay::VARCHAR)
    ) || '}'))
    || '","score":0.0}]}' AS value
FROM exported
ANTI JOIN records USING (email)
