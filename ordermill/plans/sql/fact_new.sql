SELECT order_id, customer_key, product_key, order_date, quantity, sales_amount
FROM {{fact_key_lookup}}
ANTI JOIN fact_order USING (order_id)
