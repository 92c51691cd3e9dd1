-- uses: clean_orders, clean_order_items, clean_products, clean_customers, clean_sellers, clean_payments, clean_reviews
SELECT o.*, c.* EXCLUDE (customer_id),
    p.* REPLACE (
        trunc(product_weight_g)::INT AS product_weight_g, trunc(product_length_cm)::INT AS product_length_cm,
        trunc(product_height_cm)::INT AS product_height_cm, trunc(product_width_cm)::INT AS product_width_cm
    ),
    i.* EXCLUDE (order_id, product_id), s.* EXCLUDE (seller_id), pay.* EXCLUDE (order_id), r.* EXCLUDE (order_id)
FROM clean_order_items AS i
JOIN clean_orders AS o ON o.order_id = i.order_id
JOIN clean_products AS p ON p.product_id = i.product_id
JOIN clean_customers AS c ON c.customer_id = o.customer_id
LEFT JOIN clean_sellers AS s ON s.seller_id = i.seller_id
LEFT JOIN clean_payments AS pay ON pay.order_id = i.order_id AND pay.payment_sequential = 1
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM clean_reviews ORDER BY review_id DESC) AS r ON r.order_id = i.order_id
