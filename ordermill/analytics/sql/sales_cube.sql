SELECT order_month, region, category, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(22, 2) AS revenue
FROM {{monthly_report}}
GROUP BY CUBE (order_month, region, category)
HAVING count(*) > 0
