-- uses: removed_orders
SELECT * FROM order_items ANTI JOIN removed_orders USING (order_id)
