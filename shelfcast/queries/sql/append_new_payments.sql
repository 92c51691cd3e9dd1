-- uses: received_orders, clean_payments
SELECT DISTINCT *, NULL::DATE AS drop_month FROM clean_payments
UNION ALL (
    SELECT order_id, payment_sequential,
        lower(regexp_replace(payment_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
        trunc(try_cast(regexp_extract(payment_installments, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)))::INT,
        try_cast(regexp_extract(payment_value, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)),
        drop_month
    FROM monthly_order_payments
    ANTI JOIN (SELECT * FROM received_orders WHERE removed) USING (drop_month, order_id)
    ANTI JOIN clean_payments USING (order_id, payment_sequential)
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY drop_month, line_id) = 1
)
