-- uses: removed_orders
SELECT raw.* REPLACE (
    lower(regexp_replace(raw.order_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS order_status,
    coalesce(order_approved_at, if(raw.order_status <> 'canceled', order_purchase_timestamp, NULL)) AS order_approved_at
)
FROM shop_orders AS raw ANTI JOIN removed_orders USING (order_id)
