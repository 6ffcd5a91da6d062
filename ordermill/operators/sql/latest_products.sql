SELECT DISTINCT ON (product_id) *
FROM {{products_clean}}
ORDER BY load_timestamp DESC, file_name DESC, product_name DESC, category DESC
