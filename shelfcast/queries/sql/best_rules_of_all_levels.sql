-- uses: rule_metrics_of_all_levels
WITH contenders AS (
    SELECT level, category, model,
        max(mae) FILTER (dataset = 'validation') AS validation_mae, max(mae) FILTER (dataset = 'backtest') AS backtest_mae
    FROM rule_metrics_of_all_levels
    GROUP BY level, category, model
    QUALIFY validation_mae <= min(validation_mae) OVER (PARTITION BY level, category) + 1e-9
)
SELECT DISTINCT ON (level, category) *,
    coalesce(0.6 * validation_mae + 0.3 * backtest_mae, validation_mae) AS selection_score,
    if(abs(validation_mae - backtest_mae) >= 1e-9, abs(validation_mae - backtest_mae), 0) AS consistency_penalty
FROM contenders
ORDER BY model
