WITH all_orders AS (
    SELECT order_id, customer_id, true AS exported FROM shop_orders
    UNION ALL SELECT order_id, customer_id, false FROM monthly_orders
), all_items AS (
    SELECT order_id, product_id, seller_id, true AS exported FROM order_items
    UNION ALL SELECT order_id, product_id, seller_id, false FROM monthly_order_items
), order_children AS (
    SELECT 'order_items' AS child_table, order_id, exported FROM all_items
    UNION ALL SELECT 'order_payments', order_id, true FROM order_payments
    UNION ALL SELECT 'order_payments', order_id, false FROM monthly_order_payments
    UNION ALL SELECT 'order_reviews', order_id, true FROM order_reviews
), checks(child_table, parent_table, exported, found, found_later) AS (
    SELECT child_table, 'shop_orders', exported,
        order_id IN (SELECT order_id FROM shop_orders), order_id IN (SELECT order_id FROM monthly_orders)
    FROM order_children
    UNION ALL
    SELECT 'shop_orders', 'customers', exported, customer_id IN (SELECT customer_id FROM customers), false FROM all_orders
    UNION ALL
    SELECT 'order_items', 'products', exported, product_id IN (SELECT product_id FROM products), false FROM all_items
    UNION ALL
    SELECT 'order_items', 'sellers', exported, seller_id IN (SELECT seller_id FROM sellers), false FROM all_items
    UNION ALL
    SELECT 'products', 'category_translation', true,
        product_category_name IN (SELECT product_category_name FROM category_translation), false
    FROM products WHERE product_category_name IS NOT NULL
)
SELECT child_table, child_column, parent_table,
    count(exported) FILTER (exported AND found IS NOT TRUE) AS orphans,
    count(exported) FILTER ((found OR found_later) IS NOT TRUE) AS orphans_with_drops
FROM (VALUES
    ('products', 'product_category_name', 'category_translation'),
    ('shop_orders', 'customer_id', 'customers'),
    ('order_items', 'order_id', 'shop_orders'),
    ('order_items', 'product_id', 'products'),
    ('order_items', 'seller_id', 'sellers'),
    ('order_payments', 'order_id', 'shop_orders'),
    ('order_reviews', 'order_id', 'shop_orders')
) AS relations(child_table, child_column, parent_table)
LEFT JOIN checks USING (child_table, parent_table)
GROUP BY ALL
