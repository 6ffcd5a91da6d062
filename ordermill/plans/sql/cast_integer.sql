SELECT *, {{parse_integer(raw_text)}} AS read_as
FROM {{raw_values}}
WHERE field_name IN ('order_id', 'customer_id', 'product_id', 'quantity')
