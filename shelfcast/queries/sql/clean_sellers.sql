SELECT seller_id,
    repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix AS seller_zip_code_prefix,
    if(seller_city IS NULL, NULL, coalesce(array_to_string([
        if(regexp_matches(run, '[\pL\pN]'), upper(run[1]) || lower(run[2:]), run)
        FOR run IN regexp_extract_all(
            regexp_replace(seller_city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pL\pN]+|[^\pL\pN]+')
    ], ''), '')) AS seller_city,
    upper(regexp_replace(seller_state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS seller_state
FROM sellers
