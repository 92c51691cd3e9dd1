-- uses: rule_metrics_of_all_levels
SELECT * EXCLUDE (level, model_family) FROM rule_metrics_of_all_levels WHERE level = 'overall'
