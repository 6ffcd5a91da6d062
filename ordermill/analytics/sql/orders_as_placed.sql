WITH orders AS (SELECT * EXCLUDE (file_name, load_timestamp) FROM {{latest_orders}}),
buyers AS (
    SELECT DISTINCT ON (order_id) order_id, customer_name, region
    FROM orders JOIN {{customer_version_history}} USING (customer_id)
    WHERE version_no = 1 OR valid_from::DATE <= order_date
    ORDER BY version_no DESC
),
goods AS (
    SELECT DISTINCT ON (order_id) order_id, product_name, category
    FROM orders JOIN {{product_version_history}} USING (product_id)
    WHERE version_no = 1 OR valid_from::DATE <= order_date
    ORDER BY version_no DESC
)
SELECT order_id, order_date, customer_id, customer_name, region,
       product_id, product_name, category, quantity, sales_amount
FROM orders
JOIN buyers USING (order_id)
JOIN goods USING (order_id)
