-- uses: demand_series
SELECT category, year_month, dataset, demand_next_month,
    x[-1] AS naive_lag_1, x[-2] AS naive_lag_2, x[-3] AS naive_lag_3,
    (x[-1] + x[-2]) / 2 AS naive_ma_2,
    (x[-1] + x[-2] + x[-3]) / 3 AS naive_ma_3,
    (x[-1] + x[-2] + x[-3] + x[-4] + x[-5] + x[-6]) / 6 AS naive_ma_6,
    (3 * x[-1] + 2 * x[-2] + x[-3]) / 6 AS naive_wma_3,
    x[-12] AS naive_seasonal_12
FROM (SELECT *, list(demand::DOUBLE) OVER (PARTITION BY category ORDER BY year_month) AS x FROM demand_series)
