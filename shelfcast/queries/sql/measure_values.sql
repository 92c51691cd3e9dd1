-- The non-null values of the twelve raw measures.
SELECT column_name, value::DECIMAL(20, 6) AS value FROM (
    FROM (UNPIVOT (SELECT price, freight_value FROM order_items) ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT (SELECT payment_installments, payment_value FROM order_payments) ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT (SELECT review_score FROM order_reviews) ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT (SELECT * EXCLUDE (product_id, product_category_name) FROM products) ON COLUMNS(*))
) AS cells(column_name, value)
