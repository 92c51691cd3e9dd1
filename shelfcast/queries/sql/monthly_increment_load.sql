-- uses: received_lines
SELECT drop_month, table_name,
    count(line_id) AS received,
    count(*) FILTER (removed) AS removed,
    count(*) FILTER (orphan) AS orphans,
    count(*) FILTER (appended) AS appended,
    accepted
FROM (
    SELECT DISTINCT drop_month, accepted, unnest(['shop_orders', 'order_items', 'order_payments']) AS table_name
    FROM received_lines
)
LEFT JOIN received_lines USING (drop_month, accepted, table_name)
GROUP BY drop_month, table_name, accepted
