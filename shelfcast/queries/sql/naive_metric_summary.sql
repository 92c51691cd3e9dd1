-- uses: naive_metrics
SELECT dataset, model_family, model, count(*) AS n_categories, avg(mae) AS mae, avg(rmse) AS rmse, avg(mape) AS mape
FROM naive_metrics GROUP BY ALL
