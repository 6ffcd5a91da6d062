WITH sent AS (
    SELECT order_id, file_name,
           struct_pack(customer_id, product_id, order_date, quantity, sales_amount) AS content,
           first_value(file_name) OVER (PARTITION BY order_id ORDER BY load_timestamp, file_name)
               AS first_file
    FROM {{orders_clean}}
),
originals AS (
    SELECT DISTINCT order_id, content, true AS is_same FROM sent WHERE file_name = first_file
)
SELECT first_file, file_name AS other_file, count(DISTINCT order_id) AS shared_orders,
       count(DISTINCT order_id) FILTER (is_same IS NULL) AS changed_orders
FROM sent
LEFT JOIN originals USING (order_id, content)
WHERE file_name <> first_file
GROUP BY ALL
