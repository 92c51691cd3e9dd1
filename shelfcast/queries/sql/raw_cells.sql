-- Every cell of the nine raw tables as text. A blank row keeps the columns of an empty table in sight.
WITH blank AS (SELECT true AS is_blank)
SELECT table_name, column_name, cell[2] AS value, is_blank[2] IS NULL AS is_real,
    CASE cell[1]
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(cell[1])
    END AS data_type
FROM (
    SELECT 'category_translation', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM category_translation UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'geolocation', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM geolocation UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'customers', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM customers UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'sellers', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM sellers UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'products', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM products UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'shop_orders', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM shop_orders UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'order_items', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM order_items UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'order_payments', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM order_payments UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
    UNION ALL SELECT 'order_reviews', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM (FROM order_reviews UNION ALL BY NAME FROM blank))
        ON COLUMNS(* EXCLUDE (is_blank)))
) AS cells(table_name, is_blank, column_name, cell)
