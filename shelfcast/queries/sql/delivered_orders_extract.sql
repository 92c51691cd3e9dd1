-- uses: clean_orders, product_categories
SELECT order_id, order_purchase_timestamp, order_status, product_category_name
FROM order_items JOIN clean_orders USING (order_id) JOIN product_categories USING (product_id)
WHERE order_status = 'delivered'
