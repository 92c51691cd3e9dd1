-- uses: derived_master_rows
WITH standardised AS (
    SELECT *, [
        nullif(nullif(nullif(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''), 'nan'), 'None')
        FOR text IN [
            order_id, customer_id, order_status, customer_unique_id, customer_zip_code_prefix, customer_city,
            customer_state, product_id, product_category_name, seller_id, seller_zip_code_prefix, seller_city,
            seller_state, payment_type, review_id, review_comment_title, review_comment_message
        ]
    ] AS texts
    FROM derived_master_rows
)
SELECT DISTINCT * EXCLUDE (texts) REPLACE (
    texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_status, texts[4] AS customer_unique_id,
    texts[5] AS customer_zip_code_prefix, texts[6] AS customer_city, texts[7] AS customer_state,
    texts[8] AS product_id, texts[9] AS product_category_name, texts[10] AS seller_id,
    texts[11] AS seller_zip_code_prefix, texts[12] AS seller_city, texts[13] AS seller_state,
    texts[14] AS payment_type, texts[15] AS review_id, texts[16] AS review_comment_title,
    texts[17] AS review_comment_message
)
FROM standardised
