SELECT customer_key, product_key, order_date, quantity, sales_amount,
       count(DISTINCT order_id) AS order_ids, min(order_id) AS first_order_id,
       max(order_id) AS last_order_id,
       ((order_ids - 1)::DECIMAL(20, 0) * sales_amount)::DECIMAL(22, 2) AS doubtful_revenue
FROM fact_order
GROUP BY customer_key, product_key, order_date, quantity, sales_amount
HAVING order_ids > 1
