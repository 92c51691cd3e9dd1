-- uses: lag_rolling_features
SELECT *,
    month(year_month)::INT AS month_num,
    quarter(year_month)::INT AS quarter,
    (month(year_month) = 11)::INT AS is_november,
    ((year(year_month) - 2017) * 12 + month(year_month))::INT AS month_index,
    (dense_rank() OVER (ORDER BY product_category_name) - 1)::INT AS category_enc
FROM lag_rolling_features
QUALIFY year_month >= DATE '2017-02-01' AND lag_6 IS NOT NULL
