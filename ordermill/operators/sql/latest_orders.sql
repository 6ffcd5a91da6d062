SELECT DISTINCT ON (order_id) *
FROM {{orders_clean}}
ORDER BY load_timestamp DESC, file_name DESC,
         customer_id DESC, product_id DESC, order_date DESC, quantity DESC, sales_amount DESC
