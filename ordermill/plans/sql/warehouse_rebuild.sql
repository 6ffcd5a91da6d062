SELECT order_id, order_date, customer_id, customer_name, region,
       product_id, product_name, category, quantity, sales_amount
FROM {{latest_orders}}
JOIN {{latest_customers}} USING (customer_id)
JOIN {{latest_products}} USING (product_id)
