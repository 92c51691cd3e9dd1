-- uses: received_orders, product_categories
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS year_month, product_category_name,
    count(DISTINCT order_id) AS demand, count(*) AS n_items
FROM (SELECT DISTINCT ON (order_id) * FROM received_orders WHERE NOT removed ORDER BY drop_month, line_id)
JOIN (SELECT DISTINCT ON (order_id, order_item_id) * FROM monthly_order_items ORDER BY drop_month, line_id) USING (order_id)
JOIN product_categories USING (product_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
