SELECT * EXCLUDE (file_name, load_timestamp)
FROM {{latest_orders}}
ANTI JOIN orders_stg USING (order_id)
