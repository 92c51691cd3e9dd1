SELECT order_id,
    year(order_purchase_timestamp)::INT AS purchase_year,
    month(order_purchase_timestamp)::INT AS purchase_month,
    day(order_purchase_timestamp)::INT AS purchase_day,
    (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
    quarter(order_purchase_timestamp)::INT AS purchase_quarter,
    week(order_purchase_timestamp)::INT AS purchase_week,
    hour(order_purchase_timestamp)::INT AS purchase_hour,
    floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT AS delivery_days,
    floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::INT AS estimated_delivery_days,
    CASE WHEN delivery_days <= 7 THEN 'fast_delivery' WHEN delivery_days > 7 THEN 'slow_delivery' END AS delivery_speed
FROM shop_orders
