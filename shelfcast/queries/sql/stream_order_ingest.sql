-- uses: received_orders, clean_orders
SELECT * EXCLUDE (removed, drop_month, line_id), drop_month, line_id
FROM received_orders ANTI JOIN clean_orders USING (order_id)
WHERE NOT removed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY drop_month, line_id) = 1
