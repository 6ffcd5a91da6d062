SELECT DISTINCT ON (order_id)
       order_id, customer_id, product_id, order_date, raw_data ->> 'quantity' AS quantity_text,
       sales_amount, file_name, load_timestamp
FROM {{classified_orders}}
ANTI JOIN {{orders_clean}} USING (order_id)
ANTI JOIN orders_stg USING (order_id)
WHERE verdict = 'unaccounted'
ORDER BY load_timestamp DESC, file_name DESC,
         customer_id DESC, product_id DESC, order_date DESC, quantity_text DESC, sales_amount DESC
