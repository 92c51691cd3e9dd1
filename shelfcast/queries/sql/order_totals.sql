SELECT order_id, count(*) AS n_items,
    sum(coalesce(price, 0))::DECIMAL(20, 2) AS total_price,
    sum(coalesce(freight_value, 0))::DECIMAL(20, 2) AS total_freight,
    (total_price + total_freight)::DECIMAL(20, 2) AS order_total
FROM order_items
GROUP BY order_id
