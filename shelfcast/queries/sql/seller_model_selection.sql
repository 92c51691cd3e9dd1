-- uses: autoregressions_of_all_levels, best_rules_of_all_levels
WITH runs AS (
    SELECT category, p, dataset, avg(abs(actual - prediction)) AS mae, mae + 0.1 * stddev_pop(prediction) AS objective
    FROM autoregressions_of_all_levels WHERE level = 'seller_id'
    GROUP BY category, p, dataset HAVING count(prediction) = count(*)
), contenders AS (
    SELECT category, p, coalesce(0.6 * runs.mae + 0.3 * backtest.mae, runs.mae) AS ar_score
    FROM runs LEFT JOIN (FROM runs WHERE dataset = 'backtest') AS backtest USING (category, p)
    WHERE runs.dataset = 'validation'
    QUALIFY runs.objective <= min(runs.objective) OVER (PARTITION BY category) + 1e-9
)
SELECT category AS seller_id, model AS naive_model, rules.selection_score AS naive_score, p AS ar_p, ar_score,
    if(ar_score < naive_score - 1e-9, 'arima', 'naive') AS model_family,
    if(model_family = 'arima', ar_score, naive_score) AS selection_score
FROM best_rules_of_all_levels AS rules
LEFT JOIN (SELECT DISTINCT ON (category) * FROM contenders ORDER BY p) USING (category)
WHERE level = 'seller_id'
