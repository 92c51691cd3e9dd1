-- Each product with its repaired category.
SELECT products.* REPLACE (coalesce(known.product_category_name, 'outros') AS product_category_name)
FROM products
LEFT JOIN category_translation AS known ON known.product_category_name = products.product_category_name
