WITH seen AS (
    SELECT order_id FROM {{classified_orders}} WHERE order_id IS NOT NULL
    UNION SELECT order_id FROM orders_stg
    UNION SELECT order_id FROM fact_order
),
neighbours AS (SELECT order_id, lag(order_id) OVER (ORDER BY order_id) AS id_before FROM seen)
SELECT id_before + 1 AS first_missing, order_id - 1 AS last_missing,
       (order_id::HUGEINT - id_before - 1)::DECIMAL(20, 0) AS missing_ids
FROM neighbours
WHERE missing_ids >= 10
