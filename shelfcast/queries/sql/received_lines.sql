-- uses: received_orders, clean_orders, clean_order_items, clean_payments
-- Every line of every drop, with what the monthly load does with it.
WITH RECURSIVE children AS (
    SELECT 'order_items' AS table_name, drop_month, line_id, order_id, order_item_id AS position, product_id,
        product_id IN (SELECT product_id FROM products) AND seller_id IN (SELECT seller_id FROM sellers) AS sound
    FROM monthly_order_items
    UNION ALL SELECT 'order_payments', drop_month, line_id, order_id, payment_sequential, NULL, true FROM monthly_order_payments
), lines AS (
    SELECT children.*, gone.order_id IS NOT NULL AS removed
    FROM children
    LEFT JOIN (SELECT DISTINCT drop_month, order_id FROM received_orders WHERE removed) AS gone USING (drop_month, order_id)
    UNION ALL
    SELECT 'shop_orders', drop_month, line_id, order_id, 0, NULL, customer_id IN (SELECT customer_id FROM customers), removed
    FROM received_orders
), supplied AS (
    SELECT lines.*, dense_rank() OVER (ORDER BY drop_month) AS turn,
        coalesce(order_drops, []) AS order_drops,
        order_id IN (SELECT order_id FROM clean_orders) OR coalesce(list_contains(order_drops, drop_month), false) AS has_order
    FROM lines
    LEFT JOIN (SELECT order_id, list(DISTINCT drop_month) AS order_drops FROM received_orders WHERE NOT removed GROUP BY 1)
        USING (order_id)
), progress(turn, loaded) AS (
    SELECT 1, []::DATE[]
    UNION ALL
    SELECT turn + 1, if(
        bool_and(removed OR sound IS TRUE AND (has_order OR list_has_any(order_drops, loaded)))
            AND bool_or(table_name = 'shop_orders'),
        list_append(loaded, drop_month), loaded)
    FROM progress JOIN supplied USING (turn)
    GROUP BY turn, loaded, drop_month
), stored AS (
    SELECT 'shop_orders' AS table_name, order_id, 0 AS position FROM clean_orders
    UNION SELECT 'order_items', order_id, order_item_id FROM clean_order_items
    UNION SELECT 'order_payments', order_id, payment_sequential FROM clean_payments
), checked AS (
    SELECT table_name, drop_month, line_id, order_id, position, product_id, removed,
        NOT (removed OR sound IS TRUE AND (has_order OR list_has_any(order_drops, loaded))) AS orphan,
        drop_month IN (SELECT unnest(loaded) FROM progress) AS accepted
    FROM supplied JOIN progress USING (turn)
)
SELECT checked.*, accepted AND NOT removed AND stored.order_id IS NULL AND row_number() OVER arrival = 1 AS appended
FROM checked LEFT JOIN stored USING (table_name, order_id, position)
WINDOW arrival AS (PARTITION BY table_name, order_id, position, accepted, removed ORDER BY drop_month, line_id)
