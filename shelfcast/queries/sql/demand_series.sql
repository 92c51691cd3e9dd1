-- uses: series_of_all_levels
SELECT category, year_month, demand, demand_next_month, dataset
FROM series_of_all_levels WHERE level = 'category' AND dataset IS NOT NULL
