-- uses: raw_cells, orphan_counts
WITH shapes(table_name, n_columns, n_rows, distinct_rows, distinct_keys) AS (
    SELECT 'category_translation', 2, count(*), count(DISTINCT t), count(DISTINCT row(product_category_name))
    FROM category_translation AS t
    UNION ALL SELECT 'geolocation', 5, count(*), count(DISTINCT t), count(*)
    FROM geolocation AS t
    UNION ALL SELECT 'customers', 5, count(*), count(DISTINCT t), count(DISTINCT row(customer_id))
    FROM customers AS t
    UNION ALL SELECT 'sellers', 4, count(*), count(DISTINCT t), count(DISTINCT row(seller_id))
    FROM sellers AS t
    UNION ALL SELECT 'products', 9, count(*), count(DISTINCT t), count(DISTINCT row(product_id))
    FROM products AS t
    UNION ALL SELECT 'shop_orders', 8, count(*), count(DISTINCT t), count(DISTINCT row(order_id))
    FROM shop_orders AS t
    UNION ALL SELECT 'order_items', 7, count(*), count(DISTINCT t), count(DISTINCT row(order_id, order_item_id))
    FROM order_items AS t
    UNION ALL SELECT 'order_payments', 5, count(*), count(DISTINCT t), count(DISTINCT row(order_id, payment_sequential))
    FROM order_payments AS t
    UNION ALL SELECT 'order_reviews', 7, count(*), count(DISTINCT t), count(DISTINCT row(review_id))
    FROM order_reviews AS t
)
SELECT table_name, n_rows, n_columns,
    (SELECT count(*) FROM raw_cells WHERE table_name = shapes.table_name AND is_real AND value IS NULL) AS null_cells,
    n_rows - distinct_rows AS exact_duplicates,
    n_rows - distinct_keys AS key_duplicates,
    n_rows > least(distinct_rows, distinct_keys) AS needs_review,
    (SELECT coalesce(sum(orphans), 0) FROM orphan_counts WHERE child_table = table_name)::BIGINT AS orphans
FROM shapes
