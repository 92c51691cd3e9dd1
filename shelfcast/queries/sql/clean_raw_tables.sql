-- uses: cleaned_row_counts
WITH broken(child_table) AS (
    SELECT 'shop_orders' FROM clean_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'order_items' FROM clean_order_items ANTI JOIN clean_orders USING (order_id)
    UNION ALL SELECT 'order_items' FROM clean_order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_items' FROM clean_order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL SELECT 'order_payments' FROM clean_payments ANTI JOIN clean_orders USING (order_id)
    UNION ALL SELECT 'order_reviews' FROM clean_reviews ANTI JOIN clean_orders USING (order_id)
)
SELECT table_name, rows_before, rows_after,
    rows_before - rows_after AS delta,
    if(rows_before = 0, 0, 100.0 * delta / rows_before) AS pct,
    (SELECT count(*) FROM broken WHERE child_table = table_name) AS orphans,
    NOT EXISTS (SELECT 1 FROM broken) AS exported
FROM cleaned_row_counts
