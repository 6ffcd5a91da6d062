SELECT 'CUSTOMERS' AS entity, file_name, load_timestamp, verdict, raw_data
FROM {{classified_customers}}
UNION ALL
SELECT 'PRODUCTS', file_name, load_timestamp, verdict, raw_data FROM {{classified_products}}
UNION ALL
SELECT 'ORDERS', file_name, load_timestamp, verdict, raw_data FROM {{classified_orders}}
