-- uses: best_naive_rule, demand_incremental_refresh
WITH grid AS (
    SELECT category, model, unnest((
        SELECT generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH) FROM demand_incremental_refresh
    ))::DATE AS target_month
    FROM best_naive_rule
), filled AS (
    SELECT grid.*, coalesce(demand, 0) AS actual,
        list(coalesce(demand, 0)::DOUBLE) OVER (PARTITION BY category ORDER BY target_month) AS x
    FROM grid LEFT JOIN demand_incremental_refresh ON product_category_name = category AND year_month = target_month
)
SELECT category, target_month, model, actual,
    CASE model
        WHEN 'naive_lag_1' THEN x[-2]
        WHEN 'naive_lag_2' THEN x[-3]
        WHEN 'naive_ma_2' THEN (x[-2] + x[-3]) / 2
        WHEN 'naive_ma_3' THEN (x[-2] + x[-3] + x[-4]) / 3
        WHEN 'naive_wma_3' THEN (3 * x[-2] + 2 * x[-3] + x[-4]) / 6
    END AS prediction,
    100 * avg(abs(actual - prediction) / nullif(actual, 0)) OVER (PARTITION BY category ORDER BY target_month) AS running_mape
FROM filled
WHERE target_month > (SELECT max(year_month) FROM monthly_demand)
