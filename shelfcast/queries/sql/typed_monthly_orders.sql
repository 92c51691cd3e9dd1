WITH texts AS (
    SELECT *, [
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ] AS sent
    FROM monthly_orders
), parsed AS (
    SELECT *, [
        try_cast(if(trim(text, ' ') >= '0001', regexp_extract(
            text, '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1), NULL) AS TIMESTAMP)
        FOR text IN sent
    ] AS times
    FROM texts
)
SELECT line_id, drop_month, order_id, customer_id, order_status,
    times[1] AS order_purchase_timestamp,
    times[2] AS order_approved_at,
    times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date,
    times[5] AS order_estimated_delivery_date,
    (list_count(sent) - list_count(times))::INT AS bad_values
FROM parsed
