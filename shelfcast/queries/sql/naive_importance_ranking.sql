-- uses: naive_contribution
SELECT model, avg(proxy_importance_share_pct) AS mean_share_pct, avg(improvement_pct_vs_baseline) AS mean_improvement_pct,
    row_number() OVER (ORDER BY round(mean_share_pct, 9) DESC, model)::INT AS rank
FROM naive_contribution GROUP BY model
