-- uses: monthly_base_build
SELECT count(*) AS n_rows, count(DISTINCT product_category_name) AS n_categories, count(DISTINCT year_month) AS n_months,
    min(year_month) AS first_month, max(year_month) AS last_month
FROM monthly_base_build
