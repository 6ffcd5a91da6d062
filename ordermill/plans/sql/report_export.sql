SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(22, 2) AS revenue,
       sum(length(customer_name || region || product_name || category))::BIGINT AS text_length
FROM {{sales_report}}
GROUP BY order_month
