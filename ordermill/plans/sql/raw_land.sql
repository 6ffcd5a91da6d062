SELECT *, TIMESTAMP '2025-01-01 06:00:00' AS load_timestamp FROM {{delivered_orders}}
