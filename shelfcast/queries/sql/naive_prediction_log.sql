-- uses: rule_forecasts_of_all_levels
SELECT year_month, dataset, 'naive' AS model_family, model, category, actual, prediction
FROM rule_forecasts_of_all_levels WHERE level = 'category' AND dataset IS NOT NULL
