WITH orders_seen AS (
    SELECT order_id, customer_id, min(load_timestamp) AS order_seen_at
    FROM {{orders_clean}}
    ANTI JOIN dim_customer USING (customer_id)
    GROUP BY ALL
),
customers_seen AS (
    SELECT customer_id, min(load_timestamp) AS customer_seen_at
    FROM {{customers_clean}}
    GROUP BY ALL
)
SELECT *, if(customer_seen_at IS NULL, 'waiting', 'released') AS status,
       (customer_seen_at::DATE - order_seen_at::DATE)::INTEGER AS wait_days
FROM orders_seen
LEFT JOIN customers_seen USING (customer_id)
WHERE customer_seen_at IS NULL OR customer_seen_at > order_seen_at
