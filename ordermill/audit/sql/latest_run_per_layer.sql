SELECT DISTINCT ON (layer_name) layer_name,
       coalesce(rows_processed, 0) AS rows_processed, coalesce(rows_rejected, 0) AS rows_rejected
FROM (VALUES ('CUSTOMERS_STAGING'), ('PRODUCTS_STAGING'), ('ORDERS_STAGING')) AS loads (layer_name)
LEFT JOIN run_log USING (layer_name)
ORDER BY end_time DESC, run_id DESC
