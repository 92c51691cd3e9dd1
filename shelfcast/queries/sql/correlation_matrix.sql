-- uses: master_join
WITH numbered AS (
    SELECT DISTINCT order_id, order_item_id,
        COLUMNS('^(price|freight_value|payment_installments|payment_value|review_score|product_.*_(lenght|qty|g|cm))$')::DOUBLE
    FROM master_join
    -- A row without values keeps every pair in the result.
    UNION ALL BY NAME SELECT '' AS order_id, 0 AS order_item_id
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (order_id, order_item_id))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
    if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS correlation
FROM cells AS a JOIN cells AS b USING (order_id, order_item_id)
GROUP BY ALL
