SELECT *
FROM orders_raw
WHERE load_timestamp >= (SELECT max(load_timestamp) FROM orders_raw) - INTERVAL 24 HOUR
