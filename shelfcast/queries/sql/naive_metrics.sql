-- uses: rule_metrics_of_all_levels
SELECT * EXCLUDE (level) FROM rule_metrics_of_all_levels WHERE level = 'category'
