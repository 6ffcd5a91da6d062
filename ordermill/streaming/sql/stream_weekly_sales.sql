SELECT week_start, category, count(*) AS orders, sum(quantity)::BIGINT AS quantity,
       sum(sales_amount)::DECIMAL(22, 2) AS revenue, count(*) FILTER (is_late) AS late_orders,
       sum(if(is_late, sales_amount, 0))::DECIMAL(22, 2) AS late_revenue
FROM (
    SELECT *, date_trunc('week', order_date)::DATE AS week_start,
           load_timestamp::DATE - week_start > 7 AS is_late
    FROM fact_order
)
JOIN dim_product USING (product_key)
GROUP BY week_start, category
