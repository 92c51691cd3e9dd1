-- uses: monthly_base_build
SELECT year_month, product_category_name, demand_next_month,
    demand AS prediction,
    demand - demand_next_month AS error_units,
    CASE sign(error_units) WHEN 1 THEN 'overstock' WHEN -1 THEN 'stockout' ELSE 'none' END AS impact_type,
    total_revenue / nullif(total_orders, 0) AS revenue_per_order,
    error_units * revenue_per_order AS impact_revenue
FROM monthly_base_build
