-- uses: best_rules_of_all_levels
SELECT category AS product_id, model, validation_mae, backtest_mae,
    (year_month + INTERVAL 1 MONTH)::DATE AS forecast_month, prediction
FROM best_rules_of_all_levels JOIN rule_forecasts_of_all_levels USING (level, category, model)
WHERE level = 'product_id' AND dataset IS NULL
