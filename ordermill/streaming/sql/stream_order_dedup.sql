SELECT DISTINCT ON (order_id) * EXCLUDE (file_name, load_timestamp),
       load_timestamp AS first_loaded_at, count(*) OVER (PARTITION BY order_id) AS deliveries
FROM {{orders_clean}}
ORDER BY load_timestamp, file_name DESC,
         customer_id DESC, product_id DESC, order_date DESC, quantity DESC, sales_amount DESC
