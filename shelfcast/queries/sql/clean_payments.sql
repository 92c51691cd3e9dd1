-- uses: removed_orders
SELECT * REPLACE (lower(regexp_replace(payment_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS payment_type)
FROM order_payments ANTI JOIN removed_orders USING (order_id)
