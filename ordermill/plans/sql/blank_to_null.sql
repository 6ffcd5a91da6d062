SELECT *, {{clean_text(raw_text)}} AS read_as
FROM {{raw_values}}
WHERE field_name IN ('customer_name', 'product_name', 'category')
