-- uses: category_volume_filter
SELECT * FROM feature_table_build
WHERE product_category_name IN (SELECT category FROM category_volume_filter WHERE included)
