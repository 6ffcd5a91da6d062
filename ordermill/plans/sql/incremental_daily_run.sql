WITH staged AS (
    SELECT *, 1 AS staged_in_run FROM orders_stg
    UNION ALL BY NAME
    FROM {{incremental_order_staging}}
),
customers AS (
    SELECT customer_id, {{run_of(load_timestamp)}} AS run FROM {{customers_clean}}
    UNION SELECT customer_id, 1 FROM customers_stg
    UNION SELECT customer_id, 1 FROM dim_customer
),
products AS (
    SELECT product_id, {{run_of(load_timestamp)}} AS run FROM {{products_clean}}
    UNION SELECT product_id, 1 FROM products_stg
    UNION SELECT product_id, 1 FROM dim_product
),
-- Of the staged rows that share an id, those load that are ready first.
loaded AS (
    SELECT *, greatest(staged_in_run, customer_run, product_run) AS ready_in_run
    FROM staged
    ANTI JOIN fact_order USING (order_id)
    JOIN (SELECT customer_id, min(run) AS customer_run FROM customers GROUP BY 1)
        USING (customer_id)
    JOIN (SELECT product_id, min(run) AS product_run FROM products GROUP BY 1)
        USING (product_id)
    QUALIFY ready_in_run = min(ready_in_run) OVER (PARTITION BY order_id)
),
all_orders AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, sales_amount
    FROM {{sales_report}}
    UNION ALL BY NAME
    FROM loaded
)
SELECT order_id, order_date, customer_id, customer_name, region,
       product_id, product_name, category, quantity, sales_amount
FROM all_orders
JOIN {{merged_customers}} USING (customer_id)
JOIN {{merged_products}} USING (product_id)
