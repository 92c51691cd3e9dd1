-- uses: feature_table_build
SELECT product_category_name AS category, count(*) AS n_months, avg(demand) AS mean_demand,
    100 * stddev_pop(demand) / mean_demand AS cv_pct,
    100 * avg(abs(demand - lag_1) / demand) AS mape_naive,
    mean_demand >= 50 AND n_months >= 10 AS included
FROM feature_table_build
WHERE year_month <= DATE '2018-02-01'
GROUP BY product_category_name
