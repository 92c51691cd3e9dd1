-- uses: typed_monthly_orders
SELECT * EXCLUDE (bad_values) REPLACE (
    lower(regexp_replace(raw.order_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS order_status,
    coalesce(order_approved_at, if(raw.order_status <> 'canceled', order_purchase_timestamp, NULL)) AS order_approved_at
), order_delivered_customer_date IS NULL AND (raw.order_status IS NULL OR raw.order_status = 'delivered') AS removed
FROM typed_monthly_orders AS raw
