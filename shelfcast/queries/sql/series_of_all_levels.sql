-- uses: clean_orders, monthly_demand
-- Zero-filled demand with its recent months, for categories, products, sellers and the whole shop.
WITH counted AS (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS year_month
    FROM clean_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
), sold AS (
    SELECT 'category' AS level, product_category_name AS category, year_month, demand FROM monthly_demand
    UNION ALL SELECT 'overall', 'overall', year_month, count(*) FROM counted GROUP BY year_month
    UNION ALL SELECT name, value, year_month, count(DISTINCT order_id)
    FROM (UNPIVOT order_items ON product_id, seller_id) JOIN counted USING (order_id) GROUP BY ALL
), calendar AS (
    SELECT level, unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE AS year_month
    FROM sold GROUP BY level
), filled AS (
    SELECT level, category, year_month, coalesce(demand, 0) AS demand
    FROM (SELECT DISTINCT level, category FROM sold)
    JOIN calendar USING (level)
    LEFT JOIN sold USING (level, category, year_month)
)
SELECT *,
    lead(demand) OVER months AS demand_next_month,
    CASE
        WHEN lead(demand) OVER months IS NULL THEN NULL
        WHEN year_month <= DATE '2017-12-01' THEN 'train'
        WHEN year_month <= DATE '2018-05-01' THEN 'validation'
        ELSE 'backtest'
    END AS dataset,
    demand::DOUBLE AS x0, lag(demand::DOUBLE, 1) OVER months AS x1, lag(demand::DOUBLE, 2) OVER months AS x2
FROM filled
WINDOW months AS (PARTITION BY level, category ORDER BY year_month)
