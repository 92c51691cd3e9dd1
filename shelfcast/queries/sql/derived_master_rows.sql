-- uses: master_join
SELECT *,
    year(order_purchase_timestamp)::INT AS purchase_year,
    month(order_purchase_timestamp)::INT AS purchase_month,
    day(order_purchase_timestamp)::INT AS purchase_day,
    (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
    quarter(order_purchase_timestamp)::INT AS purchase_quarter,
    week(order_purchase_timestamp)::INT AS purchase_week,
    hour(order_purchase_timestamp)::INT AS purchase_hour,
    floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT AS delivery_days,
    floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::INT AS estimated_delivery_days,
    CASE WHEN delivery_days <= 7 THEN 'fast_delivery' WHEN delivery_days > 7 THEN 'slow_delivery' END AS delivery_speed,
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
    END AS price_segment,
    length(review_comment_message)::INT AS review_message_length,
    CASE
        WHEN review_score IN (1, 2) THEN 'negative' WHEN review_score = 3 THEN 'neutral'
        WHEN review_score IN (4, 5) THEN 'positive'
    END AS review_sentiment
FROM master_join
