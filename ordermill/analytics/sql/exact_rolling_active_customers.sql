WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS sales_date
    FROM fact_order
)
SELECT sales_date, count(*) FILTER (order_date = sales_date) AS orders,
       count(DISTINCT customer_key) FILTER (order_date = sales_date) AS active_1d,
       count(DISTINCT customer_key) FILTER (order_date > sales_date - 7) AS active_7d,
       count(DISTINCT customer_key) AS active_30d
FROM days
LEFT JOIN fact_order ON order_date BETWEEN sales_date - 29 AND sales_date
GROUP BY sales_date
