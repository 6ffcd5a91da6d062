SELECT DISTINCT ON (customer_id) *
FROM {{customers_clean}}
ORDER BY load_timestamp DESC, file_name DESC, customer_name DESC, region DESC
