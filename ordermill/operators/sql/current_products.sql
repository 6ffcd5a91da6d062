SELECT DISTINCT ON (product_id) *
FROM products_stg
ORDER BY load_seq DESC, product_name DESC, category DESC
