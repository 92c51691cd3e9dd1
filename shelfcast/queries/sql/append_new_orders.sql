-- uses: stream_order_ingest
SELECT *, NULL::DATE AS drop_month FROM clean_orders
UNION ALL SELECT * EXCLUDE (line_id) FROM stream_order_ingest
