SELECT DISTINCT ON (customer_id) *
FROM customers_stg
ORDER BY load_seq DESC, customer_name DESC, region DESC
