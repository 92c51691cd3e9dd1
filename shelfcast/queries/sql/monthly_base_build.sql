-- uses: master_table_build
WITH sold AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS year_month
    FROM master_table_build
    WHERE order_status = 'delivered' AND product_category_name IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), grid AS (
    SELECT product_category_name,
        unnest((SELECT generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH) FROM sold))::DATE AS year_month
    FROM (SELECT DISTINCT product_category_name FROM sold)
)
SELECT year_month, product_category_name,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(price), 0)::DOUBLE AS total_revenue, coalesce(avg(price), 0) AS avg_price,
    coalesce(sum(freight_value), 0)::DOUBLE AS total_freight, coalesce(avg(freight_value), 0) AS avg_freight,
    coalesce(sum(payment_value), 0)::DOUBLE AS total_payment, coalesce(avg(payment_value), 0) AS avg_payment,
    total_orders AS demand,
    lead(total_orders) OVER (PARTITION BY product_category_name ORDER BY year_month) AS demand_next_month
FROM grid LEFT JOIN sold USING (year_month, product_category_name)
GROUP BY year_month, product_category_name
QUALIFY demand_next_month IS NOT NULL
