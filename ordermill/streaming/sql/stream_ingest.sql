SELECT entity, file_name, count(*) AS row_count
FROM (
    SELECT entity, file_name FROM {{classified_rows}}
    UNION ALL SELECT 'CUSTOMERS', file_name FROM {{delivered_customers}}
    UNION ALL SELECT 'PRODUCTS', file_name FROM {{delivered_products}}
    UNION ALL SELECT 'ORDERS', file_name FROM {{delivered_orders}}
)
GROUP BY ALL
