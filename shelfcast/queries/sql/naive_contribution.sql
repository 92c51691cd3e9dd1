-- uses: naive_metrics
WITH compared AS (
    SELECT category, dataset, rule.model, rule.mae, base.mae AS base_mae,
        CASE WHEN base.mae = 0 THEN NULL WHEN abs(base.mae - rule.mae) < 1e-9 THEN 0 ELSE base.mae - rule.mae END
            AS delta_mae_vs_baseline,
        100 * delta_mae_vs_baseline / base.mae AS improvement_pct_vs_baseline,
        if(delta_mae_vs_baseline < 0, 0, delta_mae_vs_baseline) AS positive_improvement
    FROM naive_metrics AS rule JOIN naive_metrics AS base USING (category, dataset)
    WHERE base.model = 'naive_lag_1'
)
SELECT *, coalesce(100 * positive_improvement / nullif(sum(positive_improvement) OVER (PARTITION BY category, dataset), 0), 0)
    AS proxy_importance_share_pct
FROM compared
