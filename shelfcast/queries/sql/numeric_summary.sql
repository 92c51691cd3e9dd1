-- uses: measure_values
SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value)::DOUBLE AS min_value,
    quantile_cont(value::DOUBLE, 0.25) AS q1,
    quantile_cont(value::DOUBLE, 0.5) AS median,
    quantile_cont(value::DOUBLE, 0.75) AS q3,
    max(value)::DOUBLE AS max_value
FROM (
    FROM measure_values
    UNION ALL FROM (UNPIVOT (SELECT epoch(COLUMNS('timestamp$|_at$|_date$'))::DECIMAL(20, 6) FROM shop_orders) ON COLUMNS(*))
    UNION ALL SELECT unnest([
        'price', 'freight_value', 'payment_installments', 'payment_value', 'review_score', 'product_name_lenght',
        'product_description_lenght', 'product_photos_qty', 'product_weight_g', 'product_length_cm',
        'product_height_cm', 'product_width_cm', 'order_purchase_timestamp', 'order_approved_at',
        'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'
    ]), NULL
)
GROUP BY column_name
