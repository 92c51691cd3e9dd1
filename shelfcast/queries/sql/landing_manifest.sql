WITH files AS (
    SELECT drop_month, 'shop_orders' AS table_name, count(*) AS n_rows, 8 AS n_columns FROM monthly_orders GROUP BY 1
    UNION ALL SELECT drop_month, 'order_items', count(*), 7 FROM monthly_order_items GROUP BY 1
    UNION ALL SELECT drop_month, 'order_payments', count(*), 5 FROM monthly_order_payments GROUP BY 1
), expected AS (
    SELECT drop_month, bool_or(files.table_name = 'shop_orders') AS drop_ok, unnest([
        'category_translation', 'geolocation', 'customers', 'sellers', 'products',
        'shop_orders', 'order_items', 'order_payments', 'order_reviews'
    ]) AS table_name
    FROM files GROUP BY drop_month
)
SELECT drop_month, table_name, table_name = 'shop_orders' AS required, n_rows IS NOT NULL AS found,
    n_rows, n_columns, drop_ok
FROM expected LEFT JOIN files USING (drop_month, table_name)
