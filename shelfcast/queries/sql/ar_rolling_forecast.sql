-- uses: autoregressions_of_all_levels
SELECT * EXCLUDE (level) FROM autoregressions_of_all_levels WHERE level = 'category'
