WITH arrivals AS (
    SELECT folder, file_name, max(arrived_at) AS load_timestamp FROM feed_lines GROUP BY ALL
),
customers_raw AS (
    FROM {{delivered_customers}} JOIN arrivals USING (file_name) WHERE folder = 'customers'
),
products_raw AS (
    FROM {{delivered_products}} JOIN arrivals USING (file_name) WHERE folder = 'products'
),
orders_raw AS (FROM {{delivered_orders}} JOIN arrivals USING (file_name) WHERE folder = 'orders'),
staged AS (
    SELECT DISTINCT ON (order_id) *
    FROM {{orders_clean}}
    ORDER BY load_timestamp::DATE, load_timestamp DESC, file_name DESC,
             customer_id DESC, product_id DESC, order_date DESC, quantity DESC, sales_amount DESC
)
SELECT order_id, order_date, customer_id, customer_name, region,
       product_id, product_name, category, quantity, sales_amount
FROM staged
JOIN {{latest_customers}} USING (customer_id)
JOIN {{latest_products}} USING (product_id)
