SELECT order_id, customer_key, product_key, order_date, quantity, sales_amount,
       if(customer_key IS NULL OR product_key IS NULL, 'waiting', 'loaded') AS status
FROM (FROM orders_stg ANTI JOIN fact_order USING (order_id))
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
