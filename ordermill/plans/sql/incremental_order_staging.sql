SELECT DISTINCT ON (order_id) * EXCLUDE (file_name, load_timestamp),
       {{run_of(load_timestamp)}} AS staged_in_run
FROM {{orders_clean}}
ANTI JOIN orders_stg USING (order_id)
ORDER BY staged_in_run, load_timestamp DESC, file_name DESC,
         customer_id DESC, product_id DESC, order_date DESC, quantity DESC, sales_amount DESC
