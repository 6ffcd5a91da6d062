WITH report AS {{sales_report}}
SELECT product_id, product_name, category, max(order_date) AS last_order_date,
       ((SELECT max(order_date) FROM report) - max(order_date))::INTEGER AS idle_days,
       count(order_id) AS orders, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
FROM dim_product
LEFT JOIN report USING (product_id, product_name, category)
GROUP BY product_id, product_name, category
HAVING coalesce((SELECT max(order_date) FROM report) - max(order_date) >= 90, true)
