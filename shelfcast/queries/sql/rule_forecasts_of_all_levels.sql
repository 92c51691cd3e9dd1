-- uses: series_of_all_levels
UNPIVOT (
    SELECT level, category, year_month, dataset, demand_next_month::DOUBLE AS actual,
        x0 AS naive_lag_1, x1 AS naive_lag_2, (x0 + x1) / 2 AS naive_ma_2, (x0 + x1 + x2) / 3 AS naive_ma_3,
        (3 * x0 + 2 * x1 + x2) / 6 AS naive_wma_3
    FROM series_of_all_levels WHERE dataset IS DISTINCT FROM 'train'
) ON COLUMNS('^naive_') INTO NAME model VALUE prediction
