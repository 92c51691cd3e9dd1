-- uses: monthly_trend
SELECT number::INT AS purchase_month, coalesce(sum(n_rows), 0)::BIGINT AS n_rows
FROM range(1, 13) AS months(number) LEFT JOIN monthly_trend ON month(year_month) = number
GROUP BY number
