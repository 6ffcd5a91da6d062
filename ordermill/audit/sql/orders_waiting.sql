WITH pending AS (
    SELECT *,
           customer_id IN (
               SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM customers_stg
           ) AS customer_known,
           product_id IN (
               SELECT product_id FROM dim_product UNION SELECT product_id FROM products_stg
           ) AS product_known
    FROM orders_stg
    ANTI JOIN fact_order USING (order_id)
)
SELECT entity, missing_id, count(*) AS waiting_orders,
       count(*) FILTER (customer_known OR product_known) AS releasable_orders,
       sum(sales_amount)::DECIMAL(22, 2) AS sales_amount, min(order_date) AS oldest_order_date
FROM (
    SELECT 'CUSTOMERS' AS entity, customer_id AS missing_id, * FROM pending WHERE NOT customer_known
    UNION ALL
    SELECT 'PRODUCTS', product_id, * FROM pending WHERE NOT product_known
)
GROUP BY entity, missing_id
