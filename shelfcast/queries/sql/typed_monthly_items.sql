WITH parsed AS (
    SELECT * REPLACE (
        try_cast(if(trim(shipping_limit_date, ' ') >= '0001', regexp_extract(
            shipping_limit_date, '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1), NULL) AS TIMESTAMP) AS shipping_limit_date,
        try_cast(regexp_extract(price, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)) AS price,
        try_cast(regexp_extract(freight_value, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)) AS freight_value
    ), list_count([sent.shipping_limit_date, sent.price, sent.freight_value]) AS n_sent
    FROM monthly_order_items AS sent
)
SELECT * EXCLUDE (n_sent),
    (n_sent - list_count([shipping_limit_date]) - list_count([price, freight_value]))::INT AS bad_values
FROM parsed
