-- uses: typed_monthly_items
WITH sent AS (
    UNPIVOT (
        SELECT drop_month, count(*) AS n_rows, count(COLUMNS('product_id|seller_id|shipping|price|freight'))
        FROM monthly_order_items GROUP BY drop_month
    ) ON COLUMNS(* EXCLUDE (drop_month, n_rows)) INTO NAME column_name VALUE n_sent
), readable AS (
    UNPIVOT (
        SELECT drop_month, count(COLUMNS('product_id|seller_id|shipping|price|freight'))
        FROM typed_monthly_items GROUP BY drop_month
    ) ON COLUMNS(* EXCLUDE (drop_month)) INTO NAME column_name VALUE n_readable
)
SELECT drop_month, column_name, n_rows, n_rows - n_sent AS null_count, n_sent - n_readable AS unreadable_count,
    100.0 * (n_rows - n_readable) / n_rows AS missing_percent
FROM sent JOIN readable USING (drop_month, column_name)
