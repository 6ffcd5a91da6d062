SELECT 'CUSTOMERS' AS entity,
       greatest(
           0,
           (SELECT max(customer_key) FROM dim_customer),
           (SELECT max(customer_key) FROM fact_order)
       ) + row_number() OVER (ORDER BY customer_id) AS surrogate_key,
       customer_id AS natural_id
FROM (SELECT customer_id FROM customers_stg EXCEPT SELECT customer_id FROM dim_customer)
UNION ALL
SELECT 'PRODUCTS',
       greatest(
           0, (SELECT max(product_key) FROM dim_product), (SELECT max(product_key) FROM fact_order)
       ) + row_number() OVER (ORDER BY product_id),
       product_id
FROM (SELECT product_id FROM products_stg EXCEPT SELECT product_id FROM dim_product)
