SELECT customer_id, customer_unique_id,
    repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix AS customer_zip_code_prefix,
    if(customer_city IS NULL, NULL, coalesce(array_to_string([
        if(regexp_matches(run, '[\pL\pN]'), upper(run[1]) || lower(run[2:]), run)
        FOR run IN regexp_extract_all(
            regexp_replace(customer_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pL\pN]+|[^\pL\pN]+')
    ], ''), '')) AS customer_city,
    upper(regexp_replace(customer_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS customer_state
FROM customers
