WITH all_orders AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, sales_amount
    FROM {{sales_report}}
    UNION ALL BY NAME
    SELECT * FROM {{load_orders}} ANTI JOIN fact_order USING (order_id)
)
SELECT order_id, order_date, customer_id, customer_name, region,
       product_id, product_name, category, quantity, sales_amount
FROM all_orders
JOIN {{merged_customers}} USING (customer_id)
JOIN {{merged_products}} USING (product_id)
