SELECT row_number() OVER (ORDER BY start_time DESC, run_id DESC)::INTEGER AS position,
       layer_name AS name, status AS state, error_message, start_time
FROM (
    FROM run_log
    WHERE start_time >= (SELECT max(end_time) FROM run_log) - INTERVAL 1 HOUR
    ORDER BY start_time DESC, run_id DESC
    LIMIT 20
)
WHERE layer_name IN ('CUSTOMERS_STAGING', 'PRODUCTS_STAGING', 'ORDERS_STAGING', 'CORE')
