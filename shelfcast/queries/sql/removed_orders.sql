SELECT order_id FROM shop_orders
WHERE order_delivered_customer_date IS NULL AND (order_status IS NULL OR order_status = 'delivered')
