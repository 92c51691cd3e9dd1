-- uses: rule_forecasts_of_all_levels
SELECT level, category, dataset, 'naive' AS model_family, model, count(*) AS n_months,
    avg(abs(actual - prediction)) AS mae,
    sqrt(avg((actual - prediction) ** 2)) AS rmse,
    100 * avg(abs(actual - prediction) / nullif(actual, 0)) AS mape
FROM rule_forecasts_of_all_levels
WHERE dataset IS NOT NULL
GROUP BY ALL
