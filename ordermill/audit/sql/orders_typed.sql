SELECT order_id, customer_id, product_id, order_date, quantity, sales_amount,
       verdict, file_name, load_timestamp
FROM {{classified_orders}}
