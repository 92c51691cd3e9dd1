-- uses: clean_geolocation, clean_orders, clean_order_items, clean_payments, clean_reviews
SELECT 1 AS load_order, 'category_translation' AS table_name, count(*) AS rows_before,
    1 + count(*) FILTER (product_category_name <> 'outros') AS rows_after
FROM category_translation
UNION ALL SELECT 2, 'geolocation', count(*), (SELECT count(*) FROM clean_geolocation) FROM geolocation
UNION ALL SELECT 3, 'customers', count(*), count(*) FROM customers
UNION ALL SELECT 4, 'sellers', count(*), count(*) FROM sellers
UNION ALL SELECT 5, 'products', count(*), count(*) FROM products
UNION ALL SELECT 6, 'shop_orders', count(*), (SELECT count(*) FROM clean_orders) FROM shop_orders
UNION ALL SELECT 7, 'order_items', count(*), (SELECT count(*) FROM clean_order_items) FROM order_items
UNION ALL SELECT 8, 'order_payments', count(*), (SELECT count(*) FROM clean_payments) FROM order_payments
UNION ALL SELECT 9, 'order_reviews', count(*), (SELECT count(*) FROM clean_reviews) FROM order_reviews
