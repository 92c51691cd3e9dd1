SELECT * FROM category_translation
UNION ALL SELECT 'outros', 'others' WHERE 'outros' NOT IN (SELECT product_category_name FROM category_translation)
