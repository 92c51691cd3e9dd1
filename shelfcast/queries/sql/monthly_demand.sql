-- uses: delivered_orders_extract
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS year_month, product_category_name,
    count(DISTINCT order_id) AS demand
FROM delivered_orders_extract
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
