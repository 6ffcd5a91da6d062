SELECT DISTINCT ON (product_id) product_id, product_name, category AS given_category
FROM {{classified_products}}
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
ORDER BY load_timestamp DESC, file_name DESC, product_name DESC, category DESC NULLS LAST
