SELECT orders_stg.*, customer_key, product_key
FROM orders_stg
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
