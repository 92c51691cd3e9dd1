-- uses: received_lines, monthly_demand
WITH final_orders AS (
    SELECT order_id, order_status, order_purchase_timestamp FROM clean_orders
    UNION ALL SELECT order_id, order_status, order_purchase_timestamp FROM received_orders
    WHERE line_id IN (SELECT line_id FROM received_lines WHERE appended AND table_name = 'shop_orders')
), final_items AS (
    SELECT order_id, product_id FROM clean_order_items
    UNION ALL SELECT order_id, product_id FROM received_lines WHERE appended AND table_name = 'order_items'
), recount AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS year_month, product_category_name,
        count(DISTINCT order_id) AS demand
    FROM final_orders JOIN final_items USING (order_id) JOIN product_categories USING (product_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT recount.*, coalesce(monthly_demand.demand, 0) AS initial_demand
FROM recount LEFT JOIN monthly_demand USING (year_month, product_category_name)
