WITH new_keys AS {{surrogate_keys}},
customer_keys AS (
    SELECT customer_key, customer_id FROM dim_customer
    UNION ALL
    SELECT surrogate_key, natural_id FROM new_keys WHERE entity = 'CUSTOMERS'
),
product_keys AS (
    SELECT product_key, product_id FROM dim_product
    UNION ALL
    SELECT surrogate_key, natural_id FROM new_keys WHERE entity = 'PRODUCTS'
)
SELECT order_id, customer_key, product_key, customer_id, product_id,
       order_date, quantity, sales_amount, load_timestamp
FROM fact_order
LEFT JOIN customer_keys USING (customer_key)
LEFT JOIN product_keys USING (product_key)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-01-01 06:00:00' AS load_timestamp
FROM (FROM orders_stg ANTI JOIN fact_order USING (order_id))
JOIN customer_keys USING (customer_id)
JOIN product_keys USING (product_id)
