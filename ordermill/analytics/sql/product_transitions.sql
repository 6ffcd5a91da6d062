SELECT product_id, next_product_id, count(*) AS transitions
FROM (
    SELECT product_id,
           lead(product_id) OVER (
               PARTITION BY customer_id ORDER BY order_date, order_id, product_id
           ) AS next_product_id
    FROM {{sales_report}}
)
WHERE product_id <> next_product_id
GROUP BY ALL
