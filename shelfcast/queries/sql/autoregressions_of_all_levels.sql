-- uses: rolling_histories
WITH changes AS (
    SELECT *, value - lag(value) OVER history AS y,
        lag(value) OVER history - lag(value, 2) OVER history AS a,
        lag(value, 2) OVER history - lag(value, 3) OVER history AS b
    FROM rolling_histories
    WINDOW history AS (PARTITION BY level, category, year_month ORDER BY history_month)
), sums AS (
    SELECT level, category, year_month, dataset, actual, count(*)::INT AS n_history,
        arg_max(value, history_month) AS latest, arg_max(y, history_month) AS last_y, arg_max(a, history_month) AS last_a,
        sum(y * a) / nullif(sum(a * a), 0) AS slope,
        sum(a * a) FILTER (b IS NOT NULL) AS aa, sum(y * a) FILTER (b IS NOT NULL) AS ya,
        sum(a * b) AS ab, sum(b * b) AS bb, sum(y * b) AS yb
    FROM changes GROUP BY ALL
)
SELECT level, category, year_month, unnest([0, 1, 2]) AS p, dataset, n_history, actual,
    latest + unnest([
        0, slope * last_y, ((ya * bb - yb * ab) * last_y + (yb * aa - ya * ab) * last_a) / nullif(aa * bb - ab * ab, 0)
    ]) AS prediction
FROM sums
