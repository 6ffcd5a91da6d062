WITH report AS (
    SELECT * EXCLUDE (region),
           sum(sales_amount) OVER (PARTITION BY customer_id, category) AS category_revenue
    FROM {{sales_report}}
)
SELECT customer_id, region, count(order_id) AS orders, count(DISTINCT product_id) AS products,
       coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (
           sign(revenue) * ((abs(revenue * 200)::HUGEINT + orders) // nullif(2 * orders, 0)) * 0.01
       )::DECIMAL(12, 2) AS average_order,
       first(category ORDER BY category_revenue DESC, category) AS top_category
FROM dim_customer
LEFT JOIN report USING (customer_id)
GROUP BY customer_key, customer_id, region
