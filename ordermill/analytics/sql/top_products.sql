SELECT region, category,
       row_number() OVER (
           PARTITION BY region, category ORDER BY sum(sales_amount) DESC, product_id
       )::INTEGER AS position,
       product_id, product_name, count(*) AS orders, sum(quantity)::BIGINT AS quantity,
       sum(sales_amount)::DECIMAL(22, 2) AS revenue
FROM {{sales_report}}
GROUP BY region, category, product_id, product_name
QUALIFY position <= 5
