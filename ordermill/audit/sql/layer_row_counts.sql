FROM (VALUES
    ('CUSTOMERS', 'CORE', (SELECT count(*) FROM dim_customer)),
    ('CUSTOMERS', 'RAW', (SELECT count(*) FROM customers_raw)),
    ('CUSTOMERS', 'STAGING', (SELECT count(*) FROM customers_stg)),
    ('ORDERS', 'CORE', (SELECT count(*) FROM fact_order)),
    ('ORDERS', 'RAW', (SELECT count(*) FROM orders_raw)),
    ('ORDERS', 'STAGING', (SELECT count(*) FROM orders_stg)),
    ('PRODUCTS', 'CORE', (SELECT count(*) FROM dim_product)),
    ('PRODUCTS', 'RAW', (SELECT count(*) FROM products_raw)),
    ('PRODUCTS', 'STAGING', (SELECT count(*) FROM products_stg))
) AS counts (entity, layer, row_count)
