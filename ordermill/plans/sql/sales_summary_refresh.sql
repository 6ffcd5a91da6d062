SELECT order_date, product_key, count(*) AS orders, sum(quantity)::BIGINT AS quantity,
       sum(sales_amount)::DECIMAL(22, 2) AS revenue,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (SELECT *, load_timestamp >= TIMESTAMP '2023-12-01' AS is_new FROM fact_order)
GROUP BY order_date, product_key
