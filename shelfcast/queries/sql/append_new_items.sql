-- uses: append_new_orders, clean_order_items
WITH checked AS (
    SELECT line_id, drop_month, order_id, order_item_id, CASE
        WHEN EXISTS (
            SELECT 1 FROM received_orders AS o WHERE removed AND o.order_id = i.order_id AND o.drop_month = i.drop_month
        ) THEN 'removed'
        WHEN (product_id IN (SELECT product_id FROM products) AND seller_id IN (SELECT seller_id FROM sellers)) IS NOT TRUE
            OR NOT EXISTS (
                SELECT 1 FROM append_new_orders AS o
                WHERE o.order_id = i.order_id AND (o.drop_month IS NULL OR o.drop_month <= i.drop_month)
            ) THEN 'orphan'
        WHEN EXISTS (
            SELECT 1 FROM clean_order_items AS s WHERE s.order_id = i.order_id AND s.order_item_id = i.order_item_id
        ) THEN 'duplicate'
    END AS obstacle
    FROM monthly_order_items AS i
)
SELECT * EXCLUDE (obstacle), coalesce(obstacle, if(row_number() OVER arrival = 1, 'inserted', 'duplicate')) AS outcome
FROM checked
WINDOW arrival AS (PARTITION BY order_id, order_item_id, obstacle ORDER BY drop_month, line_id)
