SELECT order_id, order_date, customer_id, customer_name, region,
       product_id, product_name, category, quantity, sales_amount
FROM fact_order
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
