-- uses: series_of_all_levels
-- One row per forecast and month of its history.
WITH origins AS (
    SELECT *, min(year_month) OVER (PARTITION BY level, category, dataset) AS dataset_start
    FROM series_of_all_levels
    WHERE level IN ('category', 'seller_id')
    QUALIFY dataset <> 'train'
        AND date_diff('month', min(year_month) OVER (PARTITION BY level, category), dataset_start) >= 8
)
SELECT level, category, origins.year_month, origins.dataset, origins.demand_next_month::DOUBLE AS actual,
    past.year_month AS history_month, past.demand::HUGEINT AS value
FROM origins JOIN series_of_all_levels AS past USING (level, category)
WHERE past.year_month <= origins.year_month AND past.year_month <> dataset_start
