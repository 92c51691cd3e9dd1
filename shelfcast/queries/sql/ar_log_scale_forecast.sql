-- uses: rolling_histories
WITH changes AS (
    SELECT *, ln(1 + value) AS z, z - lag(z) OVER history AS y, lag(z) OVER history - lag(z, 2) OVER history AS a
    FROM rolling_histories WHERE level = 'category'
    WINDOW history AS (PARTITION BY category, year_month ORDER BY history_month)
)
SELECT category, year_month, dataset, actual, sum(y * a) / nullif(sum(a * a), 0) AS coefficient,
    exp(arg_max(z, history_month) + coefficient * arg_max(y, history_month)) - 1 AS prediction
FROM changes GROUP BY category, year_month, dataset, actual
