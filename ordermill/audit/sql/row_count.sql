SELECT 'customers_raw' AS table_name, count(*) AS row_count FROM customers_raw
UNION ALL SELECT 'products_raw', count(*) FROM products_raw
UNION ALL SELECT 'orders_raw', count(*) FROM orders_raw
UNION ALL SELECT 'sales_report', count(*) FROM {{sales_report}}
