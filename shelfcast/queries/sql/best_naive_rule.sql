-- uses: best_rules_of_all_levels
SELECT * EXCLUDE (level) FROM best_rules_of_all_levels WHERE level = 'category'
