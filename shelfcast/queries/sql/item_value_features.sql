SELECT order_id, order_item_id,
    product_length_cm::BIGINT * product_height_cm * product_width_cm AS product_volume_cm3,
    (price + freight_value)::DOUBLE AS total_order_value,
    round_even((freight_value * 1000000)::BIGINT / nullif(price * 100, 0)::BIGINT, 0) / 10000 AS freight_ratio,
    round_even((payment_value * 1000000)::BIGINT / nullif(price * 100, 0)::BIGINT, 0) / 10000 AS payment_price_ratio,
    CASE
        WHEN payment_installments > 6 THEN 'high_installments' WHEN payment_installments > 0 THEN 'low_installments'
    END AS installment_profile,
    CASE
        WHEN freight_ratio > 0.6 THEN 'high_freight' WHEN freight_ratio > 0.1 THEN 'normal_freight'
        WHEN freight_ratio <= 0.1 THEN 'low_freight'
    END AS freight_profile,
    'standard_product' AS product_segment,
    CASE
        WHEN product_weight_g > 5000 THEN 'heavy_product' WHEN product_weight_g > 1000 THEN 'medium_product'
        WHEN product_weight_g > 0 THEN 'light_product'
    END AS weight_segment,
    CASE
        WHEN price > 500 THEN 'high_ticket' WHEN price > 100 THEN 'mid_ticket' WHEN price > 0 THEN 'low_ticket'
    END AS price_segment
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM order_payments WHERE payment_sequential = 1) USING (order_id)
