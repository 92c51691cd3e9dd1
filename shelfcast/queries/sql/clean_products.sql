-- uses: product_categories
SELECT product_id, product_category_name,
    round_even(coalesce(
        product_name_lenght, median(product_name_lenght) OVER own, median(product_name_lenght) OVER (), 0
    ), 0)::INT AS product_name_lenght,
    round_even(coalesce(
        product_description_lenght, median(product_description_lenght) OVER own, median(product_description_lenght) OVER (), 0
    ), 0)::INT AS product_description_lenght,
    round_even(coalesce(
        product_photos_qty, median(product_photos_qty) OVER own, median(product_photos_qty) OVER (), 0
    ), 0)::INT AS product_photos_qty,
    coalesce(
        product_weight_g, median(product_weight_g) OVER own, median(product_weight_g) OVER (), 0
    ) AS product_weight_g,
    coalesce(
        product_length_cm, median(product_length_cm) OVER own, median(product_length_cm) OVER (), 0
    ) AS product_length_cm,
    coalesce(
        product_height_cm, median(product_height_cm) OVER own, median(product_height_cm) OVER (), 0
    ) AS product_height_cm,
    coalesce(
        product_width_cm, median(product_width_cm) OVER own, median(product_width_cm) OVER (), 0
    ) AS product_width_cm
FROM product_categories
WINDOW own AS (PARTITION BY product_category_name)
