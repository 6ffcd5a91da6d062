WITH orphans AS (
    SELECT 'CUSTOMERS' AS entity, customer_key AS missing_key, order_id, order_date, sales_amount
    FROM fact_order ANTI JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT 'PRODUCTS', product_key, order_id, order_date, sales_amount
    FROM fact_order ANTI JOIN dim_product USING (product_key)
),
clues AS (
    SELECT entity, missing_key, min(if(entity = 'CUSTOMERS', customer_id, product_id)) AS staged_id
    FROM (SELECT DISTINCT entity, missing_key, order_id FROM orphans)
    JOIN orders_stg USING (order_id)
    GROUP BY ALL
    HAVING count(DISTINCT if(entity = 'CUSTOMERS', customer_id, product_id)) = 1
)
SELECT entity, missing_key, count(*) AS orders, sum(sales_amount)::DECIMAL(22, 2) AS revenue,
       max(order_date) AS last_order_date, staged_id
FROM orphans
LEFT JOIN clues USING (entity, missing_key)
GROUP BY ALL
