SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
       count(*) AS orders, sum(sales_amount)::DECIMAL(22, 2) AS revenue
FROM {{sales_report}}
GROUP BY customer_id
