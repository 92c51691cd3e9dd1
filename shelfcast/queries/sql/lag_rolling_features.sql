-- uses: monthly_demand
SELECT *,
    lag(demand, 1) OVER months AS lag_1, lag(demand, 2) OVER months AS lag_2,
    lag(demand, 3) OVER months AS lag_3, lag(demand, 6) OVER months AS lag_6,
    avg(demand) OVER (months ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(demand) OVER (months ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6,
    stddev_samp(demand) OVER (months ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_std_3
FROM monthly_demand
WINDOW months AS (PARTITION BY product_category_name ORDER BY year_month)
