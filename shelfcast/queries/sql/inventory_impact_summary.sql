-- uses: inventory_impact_detail
SELECT product_category_name,
    avg(error_units) AS avg_error_units,
    sum(greatest(error_units, 0))::BIGINT AS total_overstock_units,
    sum(greatest(-error_units, 0))::BIGINT AS total_stockout_units,
    avg(impact_revenue) AS avg_impact_revenue,
    coalesce(sum(impact_revenue), 0) AS total_impact_revenue,
    count(*) AS observations
FROM inventory_impact_detail
GROUP BY ALL
